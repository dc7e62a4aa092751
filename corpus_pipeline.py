"""From raw documents to tokenised training data.

Five stages, each written as a table before the next one reads it:

1. toxicity: documents scored as toxic go.
2. line_dedup: lines that near-repeat an earlier line go; a document of
   which nothing is left goes with them.
3. near_duplicates: of each group of near copies one document stays.
4. decontamination: documents that repeat a passage of the benchmark go.
5. tokens: the rest becomes token ids, with the text they decode to.

Every stage but the last returns the columns of its input.  A null text is
never toxic, repeated or contaminated and stays to the end, where it has no
tokens.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import bpe, decontamination, line_dedup, near_duplicates, toxicity
from reelhouse.llm.scratch import saved


def without(docs: DataFrame, judged: DataFrame, rejected: str) -> DataFrame:
    """``docs`` without the ids that ``judged`` rejects in every row of theirs; rows without an id stay."""
    gone = judged.where("doc_id is not null").groupBy("doc_id").agg(F.bool_and(rejected).alias("gone")).where("gone").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    network = toxicity.fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = toxicity.score_toxicity(docs, network)
    return without(docs, scored.select("doc_id", (F.col("score") >= 0.7).alias("toxic")), "toxic")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    left = line_dedup.drop_repeated_lines(docs)
    emptied = (F.col("deduplicated.n_removed") > 0) & (F.trim("text", F.lit(line_dedup.WHITE_SPACE)) == "")
    return left.where(~F.coalesce(emptied, F.lit(False))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    found = near_duplicates.component_table(docs, run=5, percent=80)
    return without(docs, found.select("doc_id", (~F.col("kept")).alias("copy")), "copy")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    found = decontamination.find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return without(docs, found.select("doc_id", (F.col("n_hit") > 0).alias("contaminated")), "contaminated")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_and_decode(docs, vocabulary)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
