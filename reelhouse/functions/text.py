"""Text functions of the warehouse: list splitting, punctuation stripping
and fixed-length character columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_list(c: Column) -> Column:
    """Split a comma-joined list on every comma, without trimming.

    Spark's separator is a regular expression; a comma has no special
    meaning, and the limit of -1 keeps trailing empty items.
    """
    return F.split(c, ",", -1)


def strip_list_punctuation(c: Column) -> Column:
    """Delete every ``[``, ``]`` and ``"``: ``["A","B"]`` becomes ``A,B``.

    The text is stripped, not parsed: inner brackets go too, backslashes
    stay, and ``[]`` becomes the empty string.
    """
    return F.translate(c, '[]"', "")


def trimmed_length(c: Column) -> Column:
    """Length in code points once trailing spaces are removed."""
    return F.length(F.rtrim(c))


def too_long(c: Column, limit: int) -> Column:
    """A value that does not fit ``varchar(limit)``, even without trailing spaces."""
    return trimmed_length(c) > limit


def cut_only(c: Column, limit: int) -> Column:
    """A value over the limit that fits once its trailing spaces go."""
    return (F.length(c) > limit) & (trimmed_length(c) <= limit)


def fit_varchar(c: Column, limit: int) -> Column:
    """Store a value in ``varchar(limit)``: surplus trailing spaces are cut."""
    return F.when(cut_only(c, limit), F.substring(c, 1, limit)).otherwise(c)
