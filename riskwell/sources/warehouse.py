"""The warehouse table, lake zones and JDBC loads.

Tables are Parquet folders. A table is created (empty, with its schema) only
when absent; loads append by default, or overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly beneath `path`; none when it doesn't exist."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(hpath) if f.isDirectory()] if fs.exists(hpath) else []


def create_table_if_absent(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty Parquet table with `schema` at `path`; True when it was created."""
    if path_exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return True


def table_load(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write rows to the table at `path`, matching columns by name."""
    df.write.mode(mode).parquet(path)


def warehouse_scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def zone_write(df: DataFrame, root: str, zone: str, name: str, partition_by: tuple[str, ...] = ()) -> str:
    """Store a dataset as Parquet under <root>/<zone>/<name>; returns the folder."""
    path = f"{root.rstrip('/')}/{zone}/{name}"
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def jdbc_load(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None) -> None:
    """Append (or overwrite) rows to a database table over JDBC; a missing table is created."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 1,
) -> DataFrame:
    """Read a database table over JDBC, in parallel ranges when a numeric column is given."""
    if partition_column and bounds:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=bounds[0],
            upperBound=bounds[1],
            numPartitions=partitions,
            properties=properties or {},
        )
    return spark.read.jdbc(url, table, properties=properties or {})
