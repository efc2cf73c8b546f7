"""A table kept current by merging changed rows into it.

Rows lie in buckets by the hash of their key. A merge rewrites only the buckets
that hold changed keys, as new files, and then publishes a new version: a small
list that says which folder holds each bucket. Readers see the old version or the
new one, never a mixture, and a merge that stops half-way changes nothing.

A large table that knows how its rows combine sets changes aside until they are as
many as its rows, and combines them when it is read. So many small merges write a
few times the rows of the changes, not the whole table each time.

One writer at a time may merge. Folders of earlier versions stay, so that jobs
still reading them can finish.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskwell.sources.warehouse import folder_names, path_exists

#: Folders of changes set aside have no bucket.
_VERSION_SCHEMA = "bucket int, folder string, buckets int, batch_id bigint, rows bigint"


class MergedTable:
    """The merged table at `root`, with the columns of `schema` and at most one row per `keys`.

    `buckets` holds for a new table only; choose it so that a bucket fits one task.
    `combine` is how merges combine rows unless they say otherwise. It must give the
    same rows in whatever order and groups the changes reach it. Tables of fewer than
    `aside_from` rows, and those without `combine`, set no changes aside.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: list[str],
        buckets: int = 64,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        aside_from: int = 100_000,
    ) -> None:
        self.spark, self.root, self.schema, self.keys, self.new_buckets = spark, root.rstrip("/"), schema, keys, buckets
        self.combine, self.aside_from = combine, aside_from

    def read(self) -> DataFrame:
        """The rows of the latest version; none when nothing was merged yet."""
        latest = self._latest()
        rows = self._rows(latest)
        return self.combine(rows) if any(r.bucket is None for r in latest) else rows

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame], DataFrame] | None = None, batch_id: int | None = None) -> None:
        """Merge `changes`, rows of the table's columns, into the table.

        `combine` gets the stored rows of the buckets concerned together with the
        changes, and returns the rows to keep, at most one per key. With the `batch_id`
        of a micro-batch, a batch that was merged already is left out.
        """
        latest = self._latest()
        if latest and batch_id is not None and latest[0].batch_id is not None and batch_id <= latest[0].batch_id:
            return
        buckets = latest[0].buckets if latest else self.new_buckets
        aside = [r for r in latest if r.bucket is None]
        bucket = self._bucket(buckets)
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        changes = changes.persist()
        try:
            changed = {r.bucket: r["count"] for r in changes.groupBy(bucket.alias("bucket")).count().collect()}
            if not changed:
                return
            new = sum(changed.values())
            stored = sum(r.rows or 0 for r in latest if r.bucket is not None)
            if combine is None and stored >= self.aside_from and new + sum(r.rows for r in aside) < stored:
                changes.write.parquet(folder)
                self._publish([*latest, Row(bucket=None, folder=folder, rows=new)], buckets, batch_id)
                return
            # Changes set aside concern nearly all buckets.
            touched = set(range(buckets)) if aside else set(changed)
            rows = self._rows([r for r in latest if r.bucket is None or r.bucket in touched])
            if aside and combine is not None:
                rows = self.combine(rows)
            merged = (combine or self.combine)(rows.unionByName(changes)).withColumn("bucket", bucket)
            merged.repartition("bucket").write.partitionBy("bucket").parquet(folder)
        finally:
            changes.unpersist()
        counts = {r.bucket: r["count"] for r in self._written(folder).groupBy("bucket").count().collect()}
        kept = [r for r in latest if r.bucket is not None and r.bucket not in touched]
        filled = [Row(bucket=b, folder=folder if b in counts else None, rows=counts.get(b, 0)) for b in sorted(touched)]
        self._publish([*kept, *filled], buckets, batch_id)

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")

    def _written(self, folder: str) -> DataFrame:
        """The rows of a merge with their buckets; none when it kept none."""
        return self.spark.read.schema(f"{self.schema}, bucket int").parquet(folder)

    def _rows(self, parts: list[Row]) -> DataFrame:
        """All rows of these parts of a version, not combined."""
        paths = [r.folder if r.bucket is None else f"{r.folder}/bucket={r.bucket}" for r in parts if r.folder]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def _latest(self) -> list[Row]:
        """Where the rows of the newest complete version lie: its buckets, then the changes set aside."""
        for number in sorted(self._version_numbers(), reverse=True):
            if path_exists(self.spark, f"{self.root}/versions/{number}/_SUCCESS"):
                return self.spark.read.schema(_VERSION_SCHEMA).parquet(f"{self.root}/versions/{number}").collect()
        return []

    def _publish(self, parts: list[Row], buckets: int, batch_id: int | None) -> None:
        number = max(self._version_numbers(), default=0) + 1
        rows = [(r.bucket, r.folder, buckets, batch_id, r.rows) for r in parts]
        self.spark.createDataFrame(rows, _VERSION_SCHEMA).coalesce(1).write.parquet(f"{self.root}/versions/{number}")

    def _version_numbers(self) -> list[int]:
        return [int(name) for name in folder_names(self.spark, f"{self.root}/versions")]
