import numpy as np
import pyarrow as pa

from reelhouse.llm.similarity import MARK_BITS, _mark_words, deal_keys, hashes, marks_of, may_link, shared_buckets, similar


def test_marks_never_rule_out_a_link():
    rng = np.random.default_rng(4)
    left, right = [], []
    for size in [1, 2, 5, 9, 40, 300, 2000] * 30:
        base = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        other = base[rng.random(size) >= rng.choice([0, 0.1, 0.2, 0.5, 1])]
        more = rng.integers(0, 1 << 63, rng.integers(0, size // 5 + 1), dtype=np.uint64)
        left.append(np.concatenate((base, base[:3])).tobytes())
        right.append(np.concatenate((other, more)).tobytes())
    a, b = hashes(left), hashes(right)
    linked = similar(a, b, 80)
    sizes = [np.diff(ends, prepend=0) for _, ends in (a, b)]
    open_ = may_link(_mark_words(marks_of(a)), sizes[0], _mark_words(marks_of(b)), sizes[1], 80)
    assert linked.any() and not linked[~open_].any()
    assert open_.sum() < len(open_)


def test_marks_have_one_size():
    marks = marks_of(hashes([b"", np.arange(3, dtype=np.uint64).tobytes()]))
    assert [len(m) for m in marks.to_pylist()] == [MARK_BITS // 8] * 2 and marks.type == pa.binary()


def test_marks_tell_large_sets_apart():
    rng = np.random.default_rng(5)
    sets = [hashes([rng.integers(0, 1 << 63, 800, dtype=np.uint64).tobytes() for _ in range(50)]) for _ in range(2)]
    size = np.full(50, 800)
    assert not may_link(_mark_words(marks_of(sets[0])), size, _mark_words(marks_of(sets[1])), size, 80).any()


def test_packed_keys_meet_like_single_ones(spark):
    rng = np.random.default_rng(6)
    keys = rng.integers(-1 << 63, 1 << 63, 60)[rng.integers(0, 60, (40, 3))]
    keys[:, 2] = rng.integers(-1 << 63, 1 << 63, 40)
    ids = rng.integers(-1 << 63, 1 << 63, 40)
    # both halves hold some of the same ids, as tasks that read the same line do
    dealt = [b for part in (slice(0, 25), slice(15, 40)) for b in deal_keys(iter([(ids[part], keys[part])]))]
    found = shared_buckets(spark.createDataFrame(pa.Table.from_batches(dealt))).collect()
    expected = {}
    for own, row in zip(ids.tolist(), keys.tolist()):
        for key in row:
            expected.setdefault(key, set()).add(own)
    got = {}
    for r in found:
        got.setdefault(r.key, []).append(r)
    assert sorted(sorted(r.id for r in rows) for rows in got.values()) == sorted(sorted(v) for v in expected.values() if len(v) > 1)
    assert all({(r.n, r.pivot) for r in rows} == {(len(rows), rows[0].pivot)} and rows[0].pivot in {r.id for r in rows} for rows in got.values())
