"""The merged table and the jobs that keep their current rows in it."""

import os

import pytest
from pyspark.sql import functions as F

from riskwell.plans.feed import latest_profile_per_company
from riskwell.sources.merged import MergedTable

SCHEMA = "k string, v int"


def newest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def contents(table):
    return {r.k: r.v for r in table.read().collect()}


def test_merges_keep_one_row_per_key_and_leave_other_buckets_alone(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), SCHEMA, ["k"], buckets=8)
    assert contents(table) == {}
    table.merge(spark.createDataFrame([(f"k{i}", 1) for i in range(40)] + [(None, 1)], SCHEMA), newest)
    before = {f for f in table.read().inputFiles()}
    table.merge(spark.createDataFrame([("k3", 5), ("k3", 4)], SCHEMA), newest)
    assert contents(table) == {f"k{i}": 5 if i == 3 else 1 for i in range(40)} | {None: 1}
    assert len(before - set(table.read().inputFiles())) == 1
    table.merge(spark.createDataFrame([], SCHEMA), newest)
    # A later reader that asks for another number of buckets keeps to the stored one.
    again = MergedTable(spark, str(tmp_path), SCHEMA, ["k"], buckets=3)
    again.merge(spark.createDataFrame([("k3", 9)], SCHEMA), newest)
    assert again.read().count() == 41 and contents(table)["k3"] == 9


def test_a_batch_is_merged_once_and_a_failed_merge_changes_nothing(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), SCHEMA, ["k"], buckets=2)

    def total(rows):
        return rows.groupBy("k").agg(F.sum("v").cast("int").alias("v"))

    one = spark.createDataFrame([("a", 1)], SCHEMA)
    for batch_id in (0, 0, 1, 0, 1):
        table.merge(one, total, batch_id)
    assert contents(table) == {"a": 2}
    with pytest.raises(Exception, match="stopped"):
        table.merge(one, lambda rows: total(rows).withColumn("v", F.raise_error(F.lit("stopped")).cast("int")), 2)
    os.makedirs(tmp_path / "versions" / "3")  # a version whose writer was lost
    assert contents(table) == {"a": 2}
    table.merge(one, total, 2)
    assert contents(table) == {"a": 3}


def test_a_large_table_is_not_written_again_for_every_small_merge(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), SCHEMA, ["k"], buckets=4, combine=newest, aside_from=20)
    table.merge(spark.createDataFrame([(f"k{i}", 1) for i in range(40)], SCHEMA), batch_id=0)
    before = set(table.read().inputFiles())
    for batch_id in (1, 2, 2):
        table.merge(spark.createDataFrame([(f"k{i}", batch_id + 1) for i in range(12)] + [(f"new{batch_id}", 1)], SCHEMA), batch_id=batch_id)
    assert before < set(table.read().inputFiles())
    expected = {f"k{i}": 3 if i < 12 else 1 for i in range(40)} | {"new1": 1, "new2": 1}
    assert contents(table) == expected and table.read().count() == 42
    # A merge with a rule of its own sees the rows as they are read.
    table.merge(spark.createDataFrame([("k0", 5)], SCHEMA), lambda rows: rows.groupBy("k").agg(F.sum("v").cast("int").alias("v")))
    assert contents(table) == expected | {"k0": 8}
    # So many changes that they are merged into the buckets.
    table.merge(spark.createDataFrame([(f"k{i}", 9) for i in range(40)] + [("k1", 8), ("k2", 8)], SCHEMA), batch_id=3)
    assert contents(table) == {f"k{i}": 9 for i in range(40)} | {"new1": 1, "new2": 1}
    assert not before & set(table.read().inputFiles())


def test_current_profiles_take_in_new_files_only(spark, sf001, tmp_path):
    feed = spark.read.parquet(f"{sf001}/profiles.parquet")
    early = F.pmod(F.xxhash64("src_file"), F.lit(2)) == 0
    grown, state = str(tmp_path / "tables"), str(tmp_path / "state")
    feed.where(early).write.parquet(f"{grown}/profiles.parquet")
    latest_profile_per_company(spark, grown, state)
    feed.where(~early).write.mode("append").parquet(f"{grown}/profiles.parquet")
    out = latest_profile_per_company(spark, grown, state)
    versions = set(os.listdir(f"{state}/current/versions"))
    whole = latest_profile_per_company(spark, sf001)
    assert out.exceptAll(whole).isEmpty() and whole.exceptAll(out).isEmpty()
    latest_profile_per_company(spark, grown, state)
    assert set(os.listdir(f"{state}/current/versions")) == versions


def deliver(path, key, measures, rows, time):
    """Write a made-up delivery that arrived at `time`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [",".join([key, *measures])] + [",".join([k, *[v] * len(measures)]) for k, v in rows]
    path.write_text("\n".join(lines) + "\n")
    os.utime(path, (time, time))
