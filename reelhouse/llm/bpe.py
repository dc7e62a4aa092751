"""Byte-level BPE encoding by speculation and verification.

For a new word, greedy longest match proposes tokens.  A proposal is what
the merge rules would give exactly if no merge would cross the border
between any two neighbouring tokens; numpy tests this for all neighbours of
all new words at once.  Only words that fail are merged rule by rule.

A null text counts as empty and has no tokens.  Repeated rows are encoded
each.  Special tokens written out in a text become their own ids, as the
vocabulary file defines.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.textscan import slices

#: How a text is cut into words before merging (the byte-level scheme's published pattern).
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words whose tokens a worker remembers; the words after these are encoded anew in each slice.
REMEMBERED_WORDS = 200_000
NEVER = np.iinfo(np.int64).max


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Vocabulary:
    """Merge rules and tokens of a byte-level BPE vocabulary."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        byte = byte_characters()
        raw = {t: bytes(byte[c] for c in t) for t in spec["model"]["vocab"]}
        self.ids = {raw[t]: i for t, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = 1 + max([*self.ids.values(), *self.special.values()])
        self.tokens = [b""] * size
        for t, i in [*self.ids.items(), *((k.encode(), v) for k, v in self.special.items())]:
            self.tokens[i] = t
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = (self.ids[bytes(byte[c] for c in t)] for t in (pair.split(" ") if isinstance(pair, str) else pair))
            whole = self.ids[self.tokens[a] + self.tokens[b]]
            self.merges[a, b] = rank, whole
            if self.rank[whole] < 0:
                self.rank[whole], self.left[whole], self.right[whole] = rank, a, b
        keys = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pairs, self.pair_rank = keys[order], np.array([r for r, _ in self.merges.values()], np.int64)[order]
        self.longest: dict[bytes, int] = {}
        for t in self.ids:
            self.longest[t[:2]] = max(len(t), self.longest.get(t[:2], 1))
        #: Tokens that the merge rules produce from their own bytes.
        self.stable = np.ones(size, bool)
        for i in np.argsort(self.rank):
            self.stable[i] = self.rank[i] < 0 or self.stable[self.left[i]] and self.stable[self.right[i]]
        made = np.flatnonzero(self.rank >= 0)
        self.stable[made] &= self.compatible(self.left[made], self.right[made], self.rank[made])
        width = np.array([len(t) for t in self.tokens])
        self.starts = np.concatenate(([0], np.cumsum(width)))
        self.bytes = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def compatible(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether no merge ranked under ``before`` would join the end of token a with the start of token b.

        Undoes the merges of both tokens from the latest to the earliest.  At
        each step the two pieces that touch must have no merge that would
        have come before the one undone last.
        """
        a, b = a.copy(), b.copy()
        before = np.broadcast_to(np.asarray(before, np.int64), a.shape).copy()
        good = np.ones(len(a), bool)
        live = np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            key = x * len(self.tokens) + y
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            crosses = (self.pairs[at] == key) & (self.pair_rank[at] < before[live])
            good[live[crosses]] = False
            rx, ry = self.rank[x], self.rank[y]
            undo_left = rx > ry
            a[live] = np.where(undo_left, self.right[x], x)
            b[live] = np.where(undo_left, y, self.left[y])
            # of two merges with one rank the one further left comes first
            before[live] = np.where(undo_left, rx, ry + 1)
            live = live[~crosses & (np.maximum(rx, ry) >= 0)]
        return good

    def propose(self, word: bytes) -> list[int]:
        """Greedy longest match."""
        ids, longest, out, at, n = self.ids, self.longest, [], 0, len(word)
        while at < n:
            for end in range(min(n, at + longest.get(word[at:at + 2], 1)), at, -1):
                token = ids.get(word[at:end])
                if token is not None:
                    out.append(token)
                    at = end
                    break
            else:
                raise ValueError(f"no token for byte {word[at]}")
        return out

    def merge(self, word: bytes) -> list[int]:
        """The merge rules themselves: of all neighbours the earliest rule first, from the left.

        Words of many pieces keep the candidate merges in a heap.
        """
        from heapq import heapify, heappop, heappush

        piece = [self.ids[word[k:k + 1]] for k in range(len(word))]
        after, before = list(range(1, len(piece) + 1)), list(range(-1, len(piece) - 1))
        rules = self.merges
        heap = [(rules[p][0], k, *p) for k, p in enumerate(zip(piece, piece[1:])) if p in rules]
        heapify(heap)
        while heap:
            _, k, a, b = heappop(heap)
            j = after[k] if piece[k] == a else len(piece)
            if j >= len(piece) or piece[j] != b:
                continue
            piece[k], piece[j], after[k] = rules[a, b][1], -1, after[j]
            if after[j] < len(piece):
                before[after[j]] = k
                if (p := (piece[k], piece[after[j]])) in rules:
                    heappush(heap, (rules[p][0], k, *p))
            if before[k] >= 0 and (p := (piece[before[k]], piece[k])) in rules:
                heappush(heap, (rules[p][0], before[k], *p))
        return [t for t in piece if t >= 0]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word, as the bytes of 32-bit integers."""
        proposed = [self.propose(w) for w in words]
        sizes = np.fromiter(map(len, proposed), np.int64, len(words))
        flat = np.fromiter((t for p in proposed for t in p), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        wrong = np.zeros(len(words), bool)
        wrong[owner[~self.stable[flat]]] = True
        inner = np.flatnonzero(owner[1:] == owner[:-1]) if len(flat) else np.empty(0, np.int64)
        wrong[owner[inner[~self.compatible(flat[inner], flat[inner + 1])]]] = True
        for k in np.flatnonzero(wrong):
            proposed[k] = self.merge(words[k])
        return [np.array(p, np.int32).tobytes() for p in proposed]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all tokens, one after another."""
        size = self.starts[ids + 1] - self.starts[ids]
        shift = np.repeat(self.starts[ids] - np.concatenate(([0], np.cumsum(size)[:-1])), size)
        return self.bytes[shift + np.arange(len(shift))]


class Encoder:
    """Encodes texts and remembers the tokens of frequent words."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.find = regex.compile(WORD).findall
        self.known: dict[str, bytes] = {s: np.array([i], np.int32).tobytes() for s, i in vocabulary.special.items()}

    def words(self, text: str) -> list[str]:
        special = self.vocabulary.special
        if not any(s in text for s in special):
            return self.find(text)
        parts = self.vocabulary.splitter.split(text)
        return [w for p in parts for w in ([p] if p in special else self.find(p))]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        cut = [self.words(t or "") for t in texts]
        new = list({w for words in cut for w in words}.difference(self.known))
        codes = dict(zip(new, self.vocabulary.encode_words([w.encode() for w in new])))
        if len(self.known) + len(codes) <= REMEMBERED_WORDS:
            self.known.update(codes)
            look = self.known.__getitem__
        else:
            known = self.known.get
            look = lambda w: known(w) or codes[w]
        return [b"".join(map(look, words)) for words in cut]


@cache
def _encoder(file: str) -> Encoder:
    with open(SparkFiles.get(file), encoding="utf-8") as f:
        return Encoder(Vocabulary(f.read()))


def _ship(spark: SparkSession, vocabulary: str) -> str:
    """Send the vocabulary file to every executor; returns its name there."""
    spark.sparkContext.addFile(vocabulary)
    return os.path.basename(vocabulary)


def _encoded(batches: Iterator[pa.RecordBatch], file: str, key: str, text: str) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(file)
    for batch in batches:
        for part in slices(batch, text):
            codes = encoder.encode(part.column(text).to_pylist())
            ends = np.cumsum([0, *map(len, codes)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(codes), np.int32)))
            yield pa.RecordBatch.from_arrays([part.column(key), ids], [key, "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], file: str) -> Iterator[pa.RecordBatch]:
    words = _encoder(file).vocabulary
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            texts = [words.decode(ids.values.to_numpy()).tobytes().decode("utf-8", "replace") if ids.is_valid else "" for ids in part.column("ids")]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])


def encode(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every text: the key column and ``ids`` (array of int), one row per row of ``docs``."""
    file = _ship(docs.sparkSession, vocabulary)
    frame = docs.select(key, text)
    return frame.mapInArrow(lambda batches: _encoded(batches, file, key, text), f"`{key}` {frame.schema[key].dataType.simpleString()}, ids array<int>")


def decode(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``text``, the text that ``ids`` stand for; bytes that are no UTF-8 become U+FFFD."""
    file = _ship(tokens.sparkSession, vocabulary)
    return tokens.mapInArrow(lambda batches: _decoded(batches, file), ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema) + ", text string")


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, ``ids`` and the ``text`` they stand for: encode, then decode, in one Python process a task, which holds the vocabulary once."""
    file = _ship(docs.sparkSession, vocabulary)
    frame = docs.select("doc_id", "text")
    return frame.mapInArrow(lambda batches: _decoded(_encoded(batches, file, "doc_id", "text"), file),
                            f"doc_id {frame.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode all texts; number of tokens and SHA-256 of the ids and of the decoded text."""
    both = encode_and_decode(docs, vocabulary)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents with the vocabulary in the folder that TOKENIZER_DIR names."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
