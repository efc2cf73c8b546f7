"""Hand-written edge cases of joins, parsing, schemas, loads, files, labels and splits."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskwell.functions import measures as mx
from riskwell.functions.keys import hash_bucket, split_of
from riskwell.operators.cleaning import clean_values
from riskwell.operators.conform import SchemaConflict, conform_schema
from riskwell.operators.joins import raw_full_outer
from riskwell.operators.labels import attach_labels, resolve_labels
from riskwell.sources.warehouse import create_table_if_absent, table_load


def test_full_outer_join_keeps_unmatched_and_multiplies_repeated_keys(spark):
    left = spark.createDataFrame([("1", "a"), ("2", "b"), ("2", "c"), (None, "d")], "k string, lv string")
    right = spark.createDataFrame([("2", "x"), ("3", "y"), (None, "z")], "rk string, rv string")
    out = raw_full_outer(left, right, "k", "rk")
    assert out.count() == 6
    keys = [(r.k, r.rk) for r in out.collect()]
    assert keys.count(("2", "2")) == 2
    assert (None, "3") in keys  # the reference mapping keeps only the left key: key 3 is lost
    coalesced = {r.key for r in out.select(F.coalesce("k", "rk").alias("key")).collect()}
    assert "3" in coalesced


def test_decimal_parsing_keeps_nine_places_and_large_ratios(spark):
    df = spark.createDataFrame([("0.123456789",), ("1.5E-4",), ("9.99E+09",), ("0.0000000005",)], "v string")
    got = [r.d for r in df.select(mx.to_decimal("v").alias("d")).collect()]
    assert [str(x) for x in got] == ["0.123456789", "0.000150000", "9990000000.000000000", "1E-9"]


def test_cleaning_trims_and_separates_missing_from_invalid(spark):
    rows = [("a", " 0.5 ", "n/a"), ("b", "", "#DIV/0!"), ("c", "\t1e-1", None), ("d", "Infinity", "NaN")]
    df = spark.createDataFrame(rows, "company_id string, m1 string, m2 string")
    out = {r.company_id: r for r in clean_values(df, ["m1", "m2"], ["company_id"]).collect()}
    assert float(out["a"].m1) == 0.5 and out["a"].m2 is None and out["a"].invalid_columns == []
    assert out["b"].m1 is None and out["b"].invalid_columns == ["m2"]
    assert float(out["c"].m1) == 0.1 and out["c"].invalid_columns == []
    assert out["d"].m1 is None and out["d"].invalid_columns == ["m1"]


def test_strict_cast_raises_where_parsing_gives_null(spark):
    df = spark.createDataFrame([("n/a",)], "v string")
    assert df.select(mx.to_decimal("v")).first()[0] is None
    with pytest.raises(Exception):
        df.select(F.col("v").cast(T.DecimalType(28, 9))).collect()


def test_conform_aligns_by_name_and_rejects_colliding_names(spark):
    df = spark.createDataFrame([("0.25", "x", "id_1", "extra")], "Tax_Rate string, COMPANY string, company_id string, junk string")
    target = T.StructType(
        [
            T.StructField("company_id", T.StringType()),
            T.StructField("company", T.StringType()),
            T.StructField("tax_rate", T.DecimalType(28, 9)),
            T.StructField("debt_ratio_percentage", T.DecimalType(28, 9)),
        ]
    )
    out = conform_schema(df, target)
    assert out.columns == ["company_id", "company", "tax_rate", "debt_ratio_percentage"]
    assert out.schema["debt_ratio_percentage"].dataType == T.DecimalType(28, 9)
    row = out.first()
    assert row.company_id == "id_1" and float(row.tax_rate) == 0.25 and row.debt_ratio_percentage is None
    shuffled = conform_schema(df.select("junk", "company_id", "Tax_Rate", "COMPANY"), target)
    assert shuffled.collect() == out.collect()
    clash = spark.createDataFrame([("1", "2")], "ID string, id string")
    with pytest.raises(SchemaConflict):
        conform_schema(clash, target)


def test_append_doubles_and_overwrite_replaces(spark, tmp_path):
    path = str(tmp_path / "table")
    schema = T.StructType([T.StructField("k", T.StringType())])
    assert create_table_if_absent(spark, path, schema)
    assert not create_table_if_absent(spark, path, schema)
    rows = spark.createDataFrame([("a",), ("b",)], schema)
    table_load(rows, path)
    table_load(rows, path)
    assert spark.read.parquet(path).count() == 4
    table_load(rows, path, mode="overwrite")
    assert spark.read.parquet(path).count() == 2


def _write(path, text: str):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_labels_take_any_one_and_absent_companies_default(spark):
    filings = spark.createDataFrame(
        [("a", 0, "2026-01-01"), ("a", 1, "2026-02-01"), ("b", None, "2026-01-05"), ("c", 0, "2026-03-01")],
        "company_id string, bankrupt int, recorded_at string",
    ).withColumn("recorded_at", F.to_timestamp("recorded_at"))
    labels = {r.company_id: r for r in resolve_labels(filings).collect()}
    assert set(labels) == {"a", "c"}
    assert labels["a"].bankrupt == 1 and labels["a"].conflicting and labels["a"].records == 2
    companies = spark.createDataFrame([("a",), ("b",), ("z",)], "company_id string")
    out = {r.company_id: r for r in attach_labels(companies, filings, absent_label=0).collect()}
    assert out["a"].bankrupt == 1 and out["b"].bankrupt == 0 and not out["b"].labelled and out["z"].bankrupt == 0


def test_split_is_a_function_of_the_key(spark):
    keys = [(f"id_{i}",) for i in range(500)]
    one = spark.createDataFrame(keys, "company_id string").coalesce(1)
    four = spark.createDataFrame(keys, "company_id string").repartition(4)
    a = {r.company_id: r.s for r in one.select("company_id", split_of("company_id").alias("s")).collect()}
    b = {r.company_id: r.s for r in four.select("company_id", split_of("company_id").alias("s")).collect()}
    assert a == b
    assert one.where(F.col("company_id") == "id_1").select(hash_bucket("company_id", "42:", 100)).first()[0] == 31


def test_imputation_strategies_keep_or_drop_rows_as_asked(spark):
    from riskwell.operators.cleaning import impute_missing

    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    mean = sorted(r.x for r in impute_missing(df, ["x"], "mean").collect())
    assert mean == [1.0, 2.0, 2.5, 3.0, 4.0]
    median = sorted(r.x for r in impute_missing(df, ["x"], "median").collect())
    assert median == [1.0, 2.0, 2.0, 3.0, 4.0]  # an actual element, not the SQL median 2.5
    assert sorted(r.x for r in impute_missing(df, ["x"], "constant", value=0.0).collect())[0] == 0.0
    assert impute_missing(df, ["x"], "drop").count() == 4


def test_unified_key_is_lost_for_ratios_only_companies_without_coalescing(spark):
    from riskwell.operators.unify import unified_companies
    from riskwell.schema import FINANCIALS_MEASURES, RATIOS_MEASURES

    ts = F.to_timestamp(F.lit("2026-01-01 00:00:00"))
    fin = spark.createDataFrame([("id_1", "f.csv")], "company_id string, src_file string")
    fin = fin.select("company_id", *[F.lit("0.5").alias(m) for m in FINANCIALS_MEASURES], "src_file", ts.alias("received_at"))
    rat = spark.createDataFrame([("id_1", "r.csv"), ("id_2", "r.csv")], "ID string, src_file string")
    rat = rat.select("ID", *[F.lit("0.25").alias(m) for m in RATIOS_MEASURES], "src_file", ts.alias("received_at"))
    kept = {r.company_id for r in unified_companies(fin, rat).collect()}
    lost = [r.company_id for r in unified_companies(fin, rat, coalesce_key=False).collect()]
    assert kept == {"id_1", "id_2"}
    assert sorted(lost, key=lambda k: (k is not None, k or "")) == [None, "id_1"]


def test_cast_decimal_lenient_and_strict(spark):
    from riskwell.operators.cleaning import cast_decimal

    df = spark.createDataFrame([(" 0.5 ", "x"), ("n/a", "y")], "v string, k string")
    assert [r.v for r in cast_decimal(df, ["v"]).orderBy("k").collect()][1] is None
    with pytest.raises(Exception):
        cast_decimal(df, ["v"], strict=True).collect()


def test_measures_parsed_together_equal_those_parsed_alone(spark):
    texts = [" 0.5\t", "1.5", "-2", "6.4180E-01", "NaN", "1d", "#DIV/0!", "", None, "0.0000000005", "1e40"]
    rows = spark.createDataFrame([(i, t, u) for i, (t, u) in enumerate(zip(texts, reversed(texts)))], "i int, a string, b string")
    alone = {"text": lambda c: c, "decimal": mx.to_decimal, "double": mx.to_double, "unit_double": mx.to_unit_double,
             "stored_double": lambda c: mx.to_decimal(c).cast("double")}
    assert set(alone) == set(mx.PARSERS)
    for name, parse in alone.items():
        got = mx.with_numbers(rows, {"a": F.col("a"), "c": F.col("b")}, name, ["i"])
        expected = rows.select("i", parse(F.col("a")).alias("a"), parse(F.col("b")).alias("c"))
        assert got.schema == expected.schema and got.orderBy("i").collect() == expected.orderBy("i").collect()
