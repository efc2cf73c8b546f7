"""Parsing of measure text into numbers.

Deliveries carry every measure as text. These expressions trim the text,
recognise missing-value tokens, accept plain or scientific decimal numbers and
convert them to DECIMAL(28,9) (rounded half away from zero) or DOUBLE. They are
built from Spark SQL functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwell.schema import DECIMAL

# Texts that mean "no value" (compared after trimming, ignoring case).
MISSING_TOKENS = ["", "n/a", "nan", "null", "none"]

# Every junk token seen in deliveries: the missing tokens plus error markers.
JUNK_TOKENS = ["", "n/a", "nan", "#div/0!", "-", "null", "none", "infinity"]

# A plain or scientific decimal number, such as 0.5, -3.75, .5 or 6.4180E-01.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_BLANKS = " \t"


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The text with surrounding spaces and tabs removed."""
    return F.btrim(as_column(c), F.lit(_BLANKS))


def is_missing_text(c: Column | str) -> Column:
    """True when the text is NULL or, trimmed, one of the missing-value tokens."""
    t = F.lower(trimmed(c))
    return as_column(c).isNull() | t.isin(MISSING_TOKENS)


def is_number_text(c: Column | str) -> Column:
    """True when the trimmed text is a plain or scientific decimal number."""
    return F.coalesce(trimmed(c).rlike(NUMBER_PATTERN), F.lit(False))


def is_invalid_text(c: Column | str) -> Column:
    """True when the text is present but is not a number (for example #DIV/0!)."""
    return ~is_missing_text(c) & ~is_number_text(c)


def to_decimal(c: Column | str) -> Column:
    """DECIMAL(28,9) of a numeric text, rounded half away from zero; else NULL."""
    return F.when(is_number_text(c), trimmed(c).try_cast(DECIMAL))


def to_double(c: Column | str) -> Column:
    """DOUBLE of a numeric text; else NULL."""
    return F.when(is_number_text(c), trimmed(c).try_cast("double"))


def in_unit_range(v: Column) -> Column:
    """The value when it lies in [0, 1], else NULL (out-of-range figures are unusable)."""
    return F.when((v >= 0) & (v <= 1), v)


def to_unit_double(c: Column | str) -> Column:
    """DOUBLE of a numeric text inside [0, 1]; else NULL."""
    return in_unit_range(to_double(c))


# Ways to turn measure text into numbers, each as steps that are applied in turn.
PARSERS: dict[str, list[Callable[[Column], Column]]] = {
    "text": [],
    "decimal": [to_decimal],
    "double": [to_double],
    "unit_double": [to_double, in_unit_range],
    # Parse to DECIMAL(28,9) as stored in the warehouse, then read back as DOUBLE.
    "stored_double": [to_decimal, lambda v: v.cast("double")],
}


def with_numbers(rows: DataFrame, texts: dict[str, Column], parse: str, keep: list[Column | str]) -> DataFrame:
    """keep... and the numbers of the measure `texts` under their names.

    The texts are parsed as one array, which is faster than a parser written out for
    each of 22 columns: code generated for all of them gets very long.
    """
    values = F.array(*texts.values())
    for step in PARSERS[parse]:
        values = F.transform(values, step)
    parsed = rows.select(*keep, values.alias("_values"))
    return parsed.select(*parsed.columns[:-1], *[F.col("_values")[i].alias(name) for i, name in enumerate(texts)])
