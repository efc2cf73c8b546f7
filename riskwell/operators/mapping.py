"""Projection of rows through a column mapping: (source name, type) -> (target name, type)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwell.functions import measures as mx


@dataclass(frozen=True)
class FieldMapping:
    src_name: str
    src_type: str
    dst_name: str
    dst_type: str


def read_mapping(field_mappings: DataFrame, mapping: str) -> list[FieldMapping]:
    """The mapping's fields in position order.

    Mappings are small configuration tables (one row per output column), so
    they are read to the driver.
    """
    rows = (
        field_mappings.where(F.col("mapping") == mapping)
        .select("position", "src_name", "src_type", "dst_name", "dst_type")
        .distinct()
        .orderBy("position")
        .collect()
    )
    if not rows:
        raise ValueError(f"no field mapping named {mapping!r}")
    return [FieldMapping(r.src_name, r.src_type, r.dst_name, r.dst_type) for r in rows]


def apply_mapping(df: DataFrame, fields: list[FieldMapping]) -> DataFrame:
    """One select: each target column is its source column converted to the target type.

    Text becomes a decimal only when it is a plain or scientific number
    (rounded half away from zero); anything else becomes NULL.
    """
    cols = []
    for f in fields:
        src = F.col(f"`{f.src_name}`")
        dst = f.dst_type.strip().lower()
        if dst == "string":
            col = src.cast("string")
        elif dst.startswith("decimal"):
            col = F.when(mx.is_number_text(src), mx.trimmed(src).try_cast(dst))
        else:
            col = src.try_cast(dst)
        cols.append(col.alias(f.dst_name))
    return df.select(*cols)
