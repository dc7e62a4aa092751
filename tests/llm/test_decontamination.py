import random
import re

from tests.llm.corpus import edited, sentence

from reelhouse.llm.decontamination import find_contamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text, items):
    """Every window of every item tried at every place."""
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        size = min(10, len(w))
        windows = {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} if w else set()
        for k in range(len(own) - size + 1):
            if tuple(own[k:k + size]) in windows:
                hit |= set(range(k, k + size))
                found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_hits_equal_plain_search(spark, documents):
    rng = random.Random(8)
    items = [(k, sentence(rng, n)) for k, n in enumerate([30, 25, 10, 11, 9, 3, 1, 60, 40])]
    items += [(20, items[0][1]), (21, None), (22, " .. "), (None, "lonely words é x"), (23, "baran " * 14)]
    texts = [None, "", "..."]
    for _ in range(120):
        parts = [sentence(rng, rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            w = (rng.choice(items)[1] or "").split(" ")
            a = rng.randrange(len(w))
            piece = " ".join(w[a:a + rng.randint(1, 40)])
            parts += [edited(rng, piece, rng.randint(0, 1)).upper() if piece else "", sentence(rng, rng.randint(0, 9))]
        texts.append(rng.choice([" ", ", ", "\n"]).join(parts))
    texts += ["baran " * 30, "é X lonely words é x"]
    out = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_contamination(
        documents(texts), spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    named = [i for i in items if i[0] is not None]
    for k, text in enumerate(texts):
        n, hit, found = plain_hits(text, items)
        assert out[k] == (n, hit, plain_hits(text, named)[2]), text


def test_no_items_and_no_documents(spark, documents):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert sorted(tuple(r)[:4] for r in find_contamination(documents(["a b", "a b"]), none).collect()) == [(0, 2, 0, []), (1, 2, 0, [])]
    some = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert find_contamination(documents([]), some).count() == 0
