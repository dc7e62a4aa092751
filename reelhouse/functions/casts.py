"""Checked parsing of raw text into typed values.

Spark's own casts trim whitespace, accept ``+`` and, with ANSI mode off,
turn overflow into NULL; a raw dump needs stricter rules.  Every parser
here returns a pair of Column expressions: the typed value (NULL when the
text is missing or invalid) and a boolean that is true exactly when a
present value fails its typed read.  All of it stays inside whole-stage
codegen: regular expressions, ``try_cast`` and comparisons, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.specs import RawField

# Java regular expressions; \z anchors at the very end, so a trailing
# newline cannot slip through as it would with $.
INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^[0-9]+(\.[0-9]+)?\z"

# Ten significant digits are enough for every range the model declares.
_MAX_DIGITS = 10


def missing_to_null(c: Column) -> Column:
    """A raw field that is NULL or the empty string is missing."""
    return F.nullif(c, F.lit(""))


def parse_int(raw: Column, lo: int, hi: int, sql_type: str) -> tuple[Column, Column]:
    """An optional minus and decimal digits within ``lo..hi``."""
    significant = F.length(F.regexp_replace(raw, r"^-?0*", ""))
    value = F.when(
        raw.rlike(INTEGER_TEXT) & (significant <= _MAX_DIGITS), raw.try_cast("bigint")
    )
    ok = value.between(lo, hi)
    typed = F.when(ok, value.cast(sql_type))
    return typed, raw.isNotNull() & ~F.coalesce(ok, F.lit(False))


def parse_rating(raw: Column, lo_tenths: int, hi_tenths: int) -> tuple[Column, Column]:
    """Digits with an optional fraction, rounded half up to one place.

    Rounding half up to tenths depends only on the second fraction digit,
    so the value is assembled from text pieces and never goes through a
    binary float or a second rounding.
    """
    whole = F.regexp_replace(F.regexp_extract(raw, r"^([0-9]+)", 1), r"^0+", "")
    fraction = F.regexp_extract(raw, r"\.([0-9]+)\z", 1)
    first = F.coalesce(F.substring(fraction, 1, 1).try_cast("int"), F.lit(0))
    round_up = F.when(F.substring(fraction, 2, 1) >= F.lit("5"), 1).otherwise(0)
    whole_int = F.when(whole == "", F.lit(0)).otherwise(whole.try_cast("bigint"))
    tenths = F.when(
        raw.rlike(DECIMAL_TEXT) & (F.length(whole) <= 4),
        whole_int * 10 + first + round_up,
    )
    ok = tenths.between(lo_tenths, hi_tenths)
    text = F.concat((tenths / 10).cast("bigint").cast("string"), F.lit("."), (tenths % 10).cast("string"))
    typed = F.when(ok, text.cast("decimal(3,1)"))
    return typed, raw.isNotNull() & ~F.coalesce(ok, F.lit(False))


def parse_field(raw: Column, spec: RawField) -> tuple[Column, Column]:
    """Typed value and violation flag for one raw field."""
    if spec.kind == "int":
        return parse_int(raw, spec.lo, spec.hi, spec.sql_type)
    if spec.kind == "rating":
        return parse_rating(raw, spec.lo, spec.hi)
    return raw, F.lit(False)


def int_to_flag(value: Column) -> Column:
    """An integer flag as boolean: 0 is false, any other value true, NULL stays."""
    return value != 0
