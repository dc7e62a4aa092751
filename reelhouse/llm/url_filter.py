"""URL filtering by a cascade of Bloom filters.

A rule list (host, path, verdict) becomes two cascades, one for the allow
rules and one for the block rules.  Level 1 of a cascade encodes the listed
keys, level 2 the keys of the corpus that level 1 takes for listed by
mistake, level 3 the listed keys that level 2 takes for mistakes, and so on
until a level makes none.  Over the corpus's own keys membership is then
exact, and a lookup is bit tests only: no join, no Python.

A URL without ``://`` and a null URL have an empty host and path and meet no
rule.  Repeated URLs and repeated rules each get the same verdict; of two
contradicting rules with the same key, block wins.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.scratch import saved

BITS_PER_KEY = 10
HASHES = 5
#: A level is sent to every task, so its size has a bound: 16 MiB.
MAX_BITS = 1 << 27

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end; path: from there up to ``?`` or ``#``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest.substr(F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path


def _positions(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(k)), F.lit(bits)) for k in range(HASHES)]


@dataclass(frozen=True)
class Level:
    number: int
    bits: int
    table: DataFrame

    @staticmethod
    def of(keys: DataFrame, number: int, count: int) -> Level:
        """One Bloom filter over the column ``key``."""
        bits = 64 * max(1, math.ceil(count * BITS_PER_KEY / 64))
        if bits > MAX_BITS:
            raise ValueError(f"{count} keys need {bits} bits; a filter level holds {MAX_BITS}")
        set_bits = (keys.select(F.explode(F.array(*_positions(F.col("key"), number, bits))).alias("at"))
                    .groupBy(F.shiftright("at", 6).alias("word"))
                    .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("value")))
        array = [0] * (bits // 64)
        for row in set_bits.collect():
            array[row.word] = row.value
        return Level(number, bits, keys.sparkSession.createDataFrame([(array,)], "words array<bigint>"))

    def may_contain(self, key: Column) -> Column:
        words = self.table.scalar()
        tests = [F.getbit(F.get(words, F.shiftright(p, 6).cast("int")), (p % 64).cast("int")) == 1
                 for p in _positions(key, self.number, self.bits)]
        return reduce(lambda a, b: a & b, tests)


class BloomCascade:
    """Exact membership of a corpus's keys in a list."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        """listed, universe: frames with a string column ``key``, without repeats or nulls."""
        inside = saved(listed.join(universe, "key", "left_semi"), "listed-keys")
        outside = universe.join(listed, "key", "left_anti")
        self.levels: list[Level] = []
        while (count := inside.count()) or not self.levels:
            level = Level.of(inside, len(self.levels) + 1, count)
            self.levels.append(level)
            mistaken = saved(outside.where(level.may_contain(F.col("key"))), "mistaken-keys")
            inside, outside = mistaken, inside

    def contains(self, key: Column) -> Column:
        """True if a key of the universe is listed: the first level that rejects it decides."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            answer = F.when(level.may_contain(key), answer).otherwise(F.lit(level.number % 2 == 0))
        return answer


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict as the struct column ``judged``.

    rules: host, path (starts with ``/``) and verdict (``allow`` or
    ``block``).  A rule fits its host and all subdomains if the path starts
    with the rule's; the longest rule wins, the longer host on a tie.  A URL
    that no cascade lists is allowed.
    """
    rules = (rules.where("host is not null and path like '/%'")
             .groupBy(F.translate("host", _UPPER, _LOWER).alias("host"), "path")
             .agg(F.max("verdict").alias("verdict"))
             .select("*", F.concat("host", "path").alias("key")))
    #: How many labels and path characters a rule has: a few pairs, however long the list is.
    shapes = sorted(((r.chars + r.letters, r.labels, r.chars) for r in
                     rules.select(F.size(F.split("host", r"\.", -1)).alias("labels"), F.length("path").alias("chars"),
                                  F.length("host").alias("letters")).groupBy("labels", "chars")
                     .agg(F.max("letters").alias("letters")).collect()), reverse=True)
    shapes = [(labels, chars) for _, labels, chars in shapes]

    def key(site: Column, path: Column, labels: int, chars: int) -> Column:
        fits = (F.size(F.split(site, r"\.", -1)) >= labels) & (F.length(path) >= chars)
        return F.when(fits, F.concat(F.substring_index(site, ".", -labels), F.substring(path, 1, chars)))

    host, path = host_and_path(F.col(url))
    parts = pages.select(F.struct("*").alias("record"), host.alias("host"), path.alias("path"))
    parts = parts.select("record", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"))
    keys = [key(F.col("host"), F.col("path"), *shape) for shape in shapes]
    if not keys:
        keys = [F.lit(None).cast("string")]
    universe = saved(parts.select(F.explode(F.array(*keys)).alias("key")).where("key is not null").distinct(), "url-keys")
    allow = BloomCascade(rules.where("verdict = 'allow'").select("key"), universe)
    block = BloomCascade(rules.where("verdict = 'block'").select("key"), universe)

    found = [F.when(k.isNotNull(), F.when(block.contains(k), F.struct(F.length(k).alias("size"), F.length(F.substring_index(k, "/", 1)).alias("host_size"), k.alias("rule"), F.lit("block").alias("verdict")))
                    .when(allow.contains(k), F.struct(F.length(k).alias("size"), F.length(F.substring_index(k, "/", 1)).alias("host_size"), k.alias("rule"), F.lit("allow").alias("verdict"))))
             for k in keys]
    best = F.array_max(F.array(*found))
    judged = parts.select("record", "host", "path", best.alias("best"))
    return judged.select("record.*", F.struct("host", "path", F.col("best.rule").alias("rule"),
                                              F.coalesce("best.verdict", F.lit("allow")).alias("verdict")).alias("judged"))


#: Editorial rules for the crawl: hosts and path prefixes, the most specific one decides.
CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by the crawl rules: one row per page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "judged.*")
