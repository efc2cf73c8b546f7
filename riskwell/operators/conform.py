"""Alignment of a delivered table to a target schema by column name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskwell.functions import measures as mx


class SchemaConflict(ValueError):
    """Two input columns have the same name once lower-cased."""


def lower_names(df: DataFrame) -> dict[str, str]:
    """lower-case name -> input name; fails on names that collide after lower-casing."""
    seen: dict[str, str] = {}
    for c in df.columns:
        k = c.lower()
        if k in seen:
            raise SchemaConflict(f"columns {seen[k]!r} and {c!r} collide after lower-casing")
        seen[k] = c
    return seen


def _convert(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DecimalType):
        return F.when(mx.is_number_text(c), mx.trimmed(c).try_cast(dtype))
    if isinstance(dtype, T.StringType):
        return c.cast("string")
    return c.try_cast(dtype)


def conform_schema(df: DataFrame, schema: T.StructType, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Select the schema's columns by case-insensitive name, converted to their
    types; absent ones become typed NULL columns. `keep` columns follow as given."""
    names = lower_names(df)
    cols = []
    for f in schema.fields:
        src = names.get(f.name.lower())
        col = _convert(F.col(f"`{src}`"), f.dataType) if src else F.lit(None).cast(f.dataType)
        cols.append(col.alias(f.name))
    for k in keep:
        src = names.get(k.lower())
        cols.append(F.col(f"`{src}`").alias(k) if src else F.lit(None).alias(k))
    return df.select(*cols)
