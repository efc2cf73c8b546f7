"""The bankruptcy watch gives the same report however filings and requests interleave."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riskwell.models import training as tr
from riskwell.schema import MEASURES, PROFILES_SCHEMA
from riskwell.streaming.watch import FILINGS_SCHEMA, watch_bankruptcies, watch_report


@pytest.fixture(scope="module")
def model(spark):
    rows = spark.range(60).select(*[(F.col("id") / 60).alias(m) for m in MEASURES], (F.col("id") < 30).cast("int").alias("bankrupt"))
    return tr.fit(rows, "linear", MEASURES)


def _files(spark):
    """Made-up filings and requests, each in two files."""
    day = lambda d: datetime(2026, 5, d)
    filings = [[("a", 1, day(9)), ("b", 0, day(5)), ("c", 1, day(2))], [("a", 1, day(6)), ("b", None, day(7)), ("d", 1, day(8))]]
    # (request, company, measures, submitted, received)
    requests = [
        [(1, "a", "0.1", 1, 1), (2, "a", "0.9", 4, 4), (4, "b", "0.1", 1, 1), (5, "c", "0.1", 1, 3), (7, None, "0.1", 1, 1)],
        [(2, "a", "0.9", 4, 8), (3, "a", "0.1", 5, 7), (6, "d", "n/a", 1, 1), (8, "d", "0.05", 1, 1), (8, "d", "0.05", 1, 1)],
    ]
    for part in filings:
        yield "filings", spark.createDataFrame(part, FILINGS_SCHEMA)
    for number, part in enumerate(requests):
        values = [{"request_id": r, "company_id": c, "submitted_at": day(s), "received_at": day(t), "src_file": f"f{number}", **dict.fromkeys(MEASURES, v)} for r, c, v, s, t in part]
        yield "profiles", spark.createDataFrame([tuple(v.get(c) for c in PROFILES_SCHEMA.names) for v in values], PROFILES_SCHEMA)


@pytest.mark.parametrize("order", [(0, 2, 1, 3), (3, 1, 2, 0)])
def test_report_does_not_depend_on_the_order_of_files(spark, model, tmp_path, order):
    files = list(_files(spark))
    for name, df in files:
        df.limit(0).write.mode("append").parquet(f"{tmp_path}/{name}")
    run = lambda: watch_bankruptcies(spark, f"{tmp_path}/filings", f"{tmp_path}/profiles", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    for i in order:
        name, df = files[i]
        df.write.mode("append").parquet(f"{tmp_path}/{name}")
        if i != order[1]:
            run()
    run()
    found = watch_report(spark, model, f"{tmp_path}/out").orderBy("company_id").collect()
    assert [(r.company_id, r.failed_at.day, r.request_id, r.recommendation) for r in found] == [("a", 6, 2, "Invest"), ("d", 8, 8, "Avoid")]
