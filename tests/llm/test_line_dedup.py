import random

from tests.llm.corpus import edited, sentence

from reelhouse.llm.line_dedup import RUN, drop_repeated_lines


def plain_dedup(rows):
    """All pairs of lines compared; each component keeps its first line."""
    lines = [(key, n, line) for key, text in rows if text is not None for n, line in enumerate(text.split("\n"))]
    trimmed = [line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)}) for *_, line in lines]
    sets = [{t[k:k + RUN] for k in range(max(1, len(t) - RUN + 1))} if t else None for t in trimmed]
    root = list(range(len(lines)))
    for i in range(len(lines)):
        for j in range(i):
            if root[i] != root[j] and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = max(root[i], root[j]), min(root[i], root[j])
                root = [b if r == a else r for r in root]
    out = {}
    for key, text in rows:
        own = [i for i, (k, *_) in enumerate(lines) if k == key]
        out[key] = None if text is None else "\n".join(lines[i][2] for i in own if root[i] == i or sets[i] is None)
    return out


def test_kept_lines_equal_all_pairs(spark, documents):
    rng = random.Random(6)
    pool = [sentence(rng, rng.randint(8, 40)) for _ in range(30)] + ["é" * 40, "ok", "baran " * 30]
    texts = [None, "", "\n", "\n\n x", "tail\n"]
    for _ in range(80):
        lines = [edited(rng, rng.choice(pool), rng.choice([0, 0, 1, 1, 6])) if rng.random() < 0.6 else sentence(rng, 12) for _ in range(rng.randint(1, 6))]
        lines += rng.choice([[], [""], ["OK "], [" \t"]])
        texts.append("\n".join(lines))
    rows = list(enumerate(texts))
    got = {r.doc_id: r.text for r in drop_repeated_lines(documents(texts)).collect()}
    assert got == plain_dedup(rows)


def test_odd_rows_and_clashing_columns(spark):
    rows = [(2, "same line here today", 1), (2, "same line here today", 1), (None, "same line here today", 2), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, line int")
    out = drop_repeated_lines(docs)
    assert out.columns == ["doc_id", "text", "line", "deduplicated"] and out.count() == 4
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_documents_without_an_id_lose_only_their_own_lines(spark):
    rows = [(None, "first line of one text\nshared line of both texts"), (None, "shared line of both texts\nsecond line of another text"), (7, "shared line of both texts")]
    out = drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(r.text for r in out) == ["first line of one text", "second line of another text", "shared line of both texts"]


def test_lines_that_differ_in_one_letter_or_word_are_repeats(spark, documents):
    pairs = [
        ("Please read about the hours before you visit us all.", "Please read about the tours before you visit us all."),
        ("The ferry to the northern islands leaves at seven every day.", "The ferry to the northern islands leaves at seven every week."),
        ("Subscribe to our letter and never miss a recipe from the kitchen.", "Subscribe to our letter and never miss a recipe from the kitchens."),
        ("All prices include tax, and delivery is free for orders above fifty.", "All prices include tax, and delivery is free for orders above forty."),
        ("Our gardeners answer every question about roses, hedges, lawns and old apple trees.", "Our gardeners answer every question about roses, hedges, lawns and odd apple trees."),
        ("The museum shows paintings, maps and letters from three centuries of trade on the river.", "The museum shows paintings, coins and letters from three centuries of trade on the river."),
    ]
    apart = ["The night train to the coast stops at every village.", "The night train to the hills skips almost all villages."]
    left = {r.doc_id: r.text for r in drop_repeated_lines(documents([line for pair in pairs for line in pair] + apart)).collect()}
    assert left == {k: line for k, line in enumerate(x for first, _ in pairs for x in (first, ""))} | {2 * len(pairs) + k: line for k, line in enumerate(apart)}
