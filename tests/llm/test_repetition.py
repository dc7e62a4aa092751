import hashlib
import random
import re

from reelhouse.llm.repetition import collapse_runs, repetition_report


def plain_runs(words):
    """Every lag compared over the whole text; a stretch counts under its smallest period only."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > at and end - at + q >= max(6, 4 * q):
                found.setdefault((at, end - at + q), q)
            at = end + 1
    return sorted((start, q, length) for (start, length), q in found.items())


def plain_collapsed(words, runs):
    gone = {k for start, q, length in runs for k in range(start + q, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def texts(seed):
    """Made-up texts of few different words, most with planted repetitions of any period."""
    rng = random.Random(seed)
    out = [None, "", "  ", "a", "a a a a a", "a a a a a a", "x\ty\nx y x y x  y", "A a A a A a A a", "é é é é é é é"]
    for _ in range(60):
        words = [rng.choice("abcdefgh"[:rng.choice((2, 3, 8))]) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            period = [rng.choice("abcdefghijklmnop") for _ in range(rng.choice((1, 2, 3, 5, 8, 9, 16, 17, 31, 40, 70)))]
            words += (period * 7)[:int(len(period) * rng.uniform(3.5, 6.5))]
            words += [rng.choice("abc") for _ in range(rng.randint(0, 20))]
        out.append(" ".join(words))
    return out


def test_runs_equal_comparison_at_every_lag(spark, documents):
    for seed in (1, 2, 3):
        rows = texts(seed)
        got = {r.doc_id: r for r in collapse_runs(documents(rows).repartition(3)).collect()}
        assert len(got) == len(rows)
        for k, text in enumerate(rows):
            words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
            runs = plain_runs(words)
            assert [(r.start, r.period, r.length) for r in got[k].runs] == runs, text
            assert got[k].collapsed == plain_collapsed(words, runs)


def test_report_names_the_run_with_most_periods(spark, documents):
    rows = ["a b a b a b a b q c c c c c c c c", "one two", None, "a b a b a b a b q x y x y x y x y"]
    got = {r.doc_id: r for r in repetition_report(documents(rows)).collect()}
    assert tuple(got[0])[1:6] == (2, 9, 8, 1, 8000)
    assert tuple(got[3])[1:6] == (2, 0, 8, 2, 4000)
    assert got[0].runs_sha256 == hashlib.sha256(b"0,8,2\n9,8,1\n").hexdigest()
    assert got[0].collapsed_sha256 == hashlib.sha256(b"a b q c").hexdigest()
    for k, left in ((1, b"one two"), (2, b"")):
        assert tuple(got[k])[1:6] == (0, None, None, None, None)
        assert (got[k].runs_sha256, got[k].collapsed_sha256) == (hashlib.sha256(b"").hexdigest(), hashlib.sha256(left).hexdigest())


def test_long_text_repeated_rows_and_empty_table(spark):
    rng = random.Random(5)
    period = [str(rng.randrange(10 ** 6)) for _ in range(60_000)]
    words = ["start"] + (period * 5)[:250_000] + ["end"]
    docs = spark.createDataFrame([(None, " ".join(words), 1), (2, "a a a a a a", 2), (2, "a a a a a a", 2)], "doc_id int, text string, runs int")
    got = sorted(([tuple(r) for r in r.runs], r.doc_id) for r in collapse_runs(docs).collect())
    assert got == [([(0, 6, 1)], 2), ([(0, 6, 1)], 2), ([(1, 250_000, 60_000)], None)]
    assert collapse_runs(docs.limit(0)).count() == 0
