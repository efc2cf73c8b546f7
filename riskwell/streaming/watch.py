"""Watch two streams, bankruptcy filings and scoring requests, for companies that failed after being scored."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwell.models.scoring import batch_score, unit_features
from riskwell.operators.latest import first_per_key
from riskwell.schema import MEASURES
from riskwell.sources.warehouse import path_exists
from riskwell.streaming.jobs import ANY_AGE, _run, profile_stream

FILINGS_SCHEMA = "company_id string, bankrupt int, recorded_at timestamp"
_FAILURES_SCHEMA = "company_id string, failed_at timestamp"
_FIRST_DELIVERY = ["received_at", "src_file"]


def watch_bankruptcies(
    spark: SparkSession, filings: str, profiles: str, out_root: str, checkpoint: str, trigger: dict | None = None
) -> None:
    """Read new filing and profile files, each once across restarts, and note failures and first deliveries of requests.

    Every micro-batch writes a folder of its own, which a replay overwrites. What
    `watch_report` makes of them doesn't depend on the order in which files came.
    """

    def note_failures(batch: DataFrame, batch_id: int) -> None:
        failed = batch.where("bankrupt = 1 and company_id is not null").groupBy("company_id").agg(F.min("recorded_at").alias("failed_at"))
        failed.write.mode("overwrite").parquet(f"{out_root}/failures/batch_id={batch_id}")

    def note_requests(batch: DataFrame, batch_id: int) -> None:
        first = first_per_key(batch, ["request_id"], _FIRST_DELIVERY)
        columns = ["request_id", "company_id", "submitted_at", "received_at", "src_file", *MEASURES]
        first.select(*columns).write.mode("overwrite").parquet(f"{out_root}/requests/batch_id={batch_id}")

    new = spark.readStream.schema(FILINGS_SCHEMA).option("maxFileAge", ANY_AGE).option("recursiveFileLookup", "true").parquet(filings)
    _run(new.writeStream.foreachBatch(note_failures).option("checkpointLocation", f"{checkpoint}/filings"), trigger)
    requests = profile_stream(spark, profiles)
    _run(requests.writeStream.foreachBatch(note_requests).option("checkpointLocation", f"{checkpoint}/profiles"), trigger)


def watch_report(spark: SparkSession, model: PipelineModel, out_root: str) -> DataFrame:
    """Each company that failed after being scored, with the advice on its latest request first delivered before that.

    A company fails at its earliest filing of a bankruptcy. Only the requests that
    count are scored.
    """
    if not (path_exists(spark, f"{out_root}/failures") and path_exists(spark, f"{out_root}/requests")):
        return spark.createDataFrame(
            [], _FAILURES_SCHEMA + ", request_id bigint, submitted_at timestamp, probability double, recommendation string"
        )
    failures = spark.read.parquet(f"{out_root}/failures").groupBy("company_id").agg(F.min("failed_at").alias("failed_at"))
    requests = first_per_key(spark.read.parquet(f"{out_root}/requests"), ["request_id"], _FIRST_DELIVERY)
    before = requests.join(failures, "company_id").where("received_at < failed_at")
    latest = first_per_key(before, ["company_id"], [F.desc("submitted_at"), F.desc("request_id")])
    keep = ["company_id", "failed_at", "request_id", "submitted_at"]
    return batch_score(model, unit_features(latest, MEASURES), keep).select(*keep, "probability", "recommendation")
