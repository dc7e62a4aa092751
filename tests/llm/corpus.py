"""Made-up documents with near copies, shared passages and odd rows."""

import random

VOCABULARY = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "ran tel vis pon sud".split()]


def sentence(rng, n):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


def edited(rng, text, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = rng.choice(VOCABULARY) + "x"
    return " ".join(words)


def documents(seed, families=12, copies=9, alone=20):
    """Texts of 1 to 120 words; members of a family differ in 0 to 12 words."""
    rng = random.Random(seed)
    texts = [sentence(rng, rng.randint(1, 120)) for _ in range(alone)]
    for _ in range(families):
        base = sentence(rng, rng.randint(20, 120))
        texts += [edited(rng, base, rng.randint(0, 12)) for _ in range(copies)] + [base]
    texts += ["", None, "   ", "one", "one", "One\tONE", "two words", "TWO  words", "é è x", "a\n\nb c"]
    rng.shuffle(texts)
    return texts
