"""Projection and list-normalising operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import split_list


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by an explicit map; every source column must exist."""
    absent = [c for c in mapping if c not in df.columns]
    if absent:
        raise KeyError(f"cannot rename missing columns {absent}")
    return df.withColumnsRenamed(mapping)


def project_drop(df: DataFrame, *cols: str) -> DataFrame:
    """Remove columns; every one must exist."""
    absent = [c for c in cols if c not in df.columns]
    if absent:
        raise KeyError(f"cannot drop missing columns {absent}")
    return df.drop(*cols)


def explode_list(df: DataFrame, keep: list[str], list_col: str, item: str, keep_empty: bool = False) -> DataFrame:
    """One row per item of a comma-joined list column.

    Items are neither trimmed nor de-duplicated.  A missing list gives no
    row, or with ``keep_empty`` exactly one row whose item is NULL.
    """
    gen = F.explode_outer if keep_empty else F.explode
    return df.select(*keep, gen(split_list(F.col(list_col))).alias(item))


def filter_not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Rows in which every one of ``cols`` is present."""
    return df.dropna("any", subset=list(cols))
