import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelhouse.llm.bpe import Encoder, Vocabulary, decode, encode, encode_and_decode

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def encoder():
    with open(FILE, encoding="utf-8") as f:
        return Encoder(Vocabulary(f.read()))


def ids(encoder, text):
    return memoryview(encoder.encode([text])[0]).cast("i").tolist()


def check(encoder, library, text):
    want = library.encode(text, add_special_tokens=False).ids
    got = ids(encoder, text)
    assert got == want
    back = encoder.vocabulary.decode(__import__("numpy").array(got, int)).tobytes().decode("utf-8", "replace")
    assert back == library.decode(want, skip_special_tokens=False)


def test_every_character(encoder, library):
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for at in range(0, len(points), 5000):
        text = "".join(f"a{chr(c)}1 {chr(c)}" for c in points[at:at + 5000])
        check(encoder, library, text)


def test_odd_texts(encoder, library):
    for text in ["", " ", "\n\n  x", "a<|endoftext|>b <|endoftext|>", "<|endoftext|", "aaaaaaaaaaaaaaa", "they'll 'LL it's",
                 "x" * 5000, " \t \u00a0 \u2028y", "1234567890" * 30, "\0\x1c\x85", "e\u0301 \U0001f600\U0001f600"]:
        check(encoder, library, text)


def test_random_syllable_words(encoder, library):
    rng = random.Random(5)
    parts = "the er an in ation wh ly ing ä ß ciones 'll 99 ## \n  ß a b ab ba aab".split(" ")
    for _ in range(300):
        check(encoder, library, "".join(rng.choice(parts) for _ in range(rng.randint(1, 400))))


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=80))
def test_any_text(encoder, library, text):
    check(encoder, library, text)


def test_frames_with_nulls_repeats_and_clashing_columns(spark, library):
    rows = [(1, "hello world", 5), (1, "hello world", 5), (None, None, None), (2, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids int")
    out = sorted(map(tuple, decode(encode(docs, FILE), FILE).collect()), key=repr)
    hello = library.encode("hello world").ids
    assert out == sorted([(1, hello, "hello world"), (1, hello, "hello world"), (None, [], ""), (2, [], "")], key=repr)
    assert encode(docs.limit(0), FILE).count() == 0


def test_both_ways_share_one_python_process(spark, capsys):
    docs = spark.createDataFrame([(1, "hello world"), (1, "hello world"), (None, None), (2, "")], "doc_id bigint, text string")
    both = encode_and_decode(docs, FILE)
    assert sorted(map(tuple, both.collect()), key=repr) == sorted(map(tuple, decode(encode(docs, FILE), FILE).collect()), key=repr)
    capsys.readouterr()
    both.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
