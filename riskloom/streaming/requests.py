"""Structured Streaming jobs over scoring requests.

Requests land as Parquet files (``request_id, received_at, payload``) in a
landing folder, in arrival order. The jobs:

* ``ingest``: parse and validate each payload (the batch parser, a pure
  projection), set malformed ones aside with a reason, and keep the first
  delivery of each transaction, within a micro-batch and against the
  requests stored before it. Late requests are kept too.
* ``score``: enrich each request from stored per-customer features (a
  stream-static join, never the request's own batch), apply a fitted
  preprocessing and model, and add risk level and decision.
* ``overview``: alert counts per event-time window, updated as batches
  arrive.

Every sink is a file sink or an idempotent batch writer with its own
checkpoint, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import decision, risk_level
from riskloom.sources.tables import REQUESTS_SCHEMA, latest_per_key, parse_requests

INGEST_COLUMNS = [
    "transaction_id",
    "request_id",
    "received_at",
    "customer_id",
    "event_time",
    "transaction_amount",
    "merchant_id",
    "merchant_category",
    "device_id",
    "channel",
    "location",
]


def request_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Raw requests from the landing folder, oldest files first."""
    return (
        spark.readStream.schema(REQUESTS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def ingest(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid requests, redeliveries included; quarantined requests with a reason)."""
    parsed = parse_requests(raw)
    bad = parsed.where(F.col("reject_reason").isNotNull()).select(
        "request_id", "received_at", "payload", F.col("reject_reason").alias("reason")
    )
    return parsed.where(F.col("reject_reason").isNull()).select(*INGEST_COLUMNS), bad


def first_deliveries(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The earliest received row of each transaction in ``batch`` that isn't among the ``stored`` ones.

    A redelivery repeats the event time, so only stored rows from the batch's
    earliest event time on are read.
    """
    first = latest_per_key(batch, "transaction_id", [F.col("received_at").asc(), F.col("request_id").asc()])
    start = batch.agg(F.min(F.unix_micros("event_time"))).collect()[0][0]  # one number
    known = stored.where(F.col("event_time") >= F.timestamp_micros(F.lit(start).cast("long"))).select("transaction_id")
    return first.join(known, "transaction_id", "left_anti").select(*INGEST_COLUMNS)


def score(requests: DataFrame, customer_features: DataFrame, scorer: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Enrich with stored customer features and score.

    ``customer_features`` has ``customer_id, avg_amount, std_amount``;
    customers without history get NULL features. ``scorer`` maps the
    enriched rows to rows with a ``score`` column (a fitted preprocessing
    and model).
    """
    feats = customer_features.select(
        "customer_id", F.col("avg_amount").alias("avg_amount_per_user"), F.col("std_amount").alias("std_amount_per_user")
    )
    enriched = requests.join(feats, "customer_id", "left").select(
        "transaction_id",
        "customer_id",
        "event_time",
        "transaction_amount",
        F.log1p("transaction_amount").alias("amount_log"),
        F.hour("event_time").cast("double").alias("hour_of_day"),
        F.weekday("event_time").cast("double").alias("day_of_week"),
        "avg_amount_per_user",
        "std_amount_per_user",
        (F.col("transaction_amount") / (F.col("avg_amount_per_user") + F.lit(1e-6))).alias("amount_to_avg_ratio"),
        "merchant_category",
        "merchant_id",
        "device_id",
        "location",
        F.lit(0).alias("is_fraud"),
    )
    scored = scorer(enriched)
    return scored.select(
        "transaction_id",
        "customer_id",
        "event_time",
        "transaction_amount",
        F.col("score").alias("fraud_score"),
        risk_level("score").alias("risk_level"),
        decision("score").alias("decision"),
    )


def alerts(scored: DataFrame, threshold: float = 0.8) -> DataFrame:
    return scored.where(F.col("fraud_score") > threshold).select(
        "transaction_id", "customer_id", "event_time", "transaction_amount", "fraud_score"
    )


def overview(scored: DataFrame, width: str = "1 hour", delay: str = "3 days") -> DataFrame:
    """Scored rows and High alerts per tumbling event-time window, with their percentage."""
    w = scored.withWatermark("event_time", delay).groupBy(F.window("event_time", width).alias("w")).agg(
        F.count(F.lit(1)).alias("total_scored"), F.count_if(F.col("fraud_score") > 0.8).alias("high_alerts")
    )
    return w.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "total_scored",
        "high_alerts",
        F.bround(100.0 * F.col("high_alerts") / F.col("total_scored"), 2).alias("high_pct"),
    )


def file_sink(
    df: DataFrame, path: str, checkpoint: str, available_now: bool = True, name: str | None = None, interval: str = "10 seconds"
):
    """Start an exactly-once Parquet append sink (run to the end of the input, or every ``interval``)."""
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def versioned_batches(
    df: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    change: Callable[[DataFrame, int], DataFrame] = lambda batch, batch_id: batch,
    mode: str = "update",
):
    """Write each micro-batch, as ``change`` returns it, to ``path/batch=<id>``; a replayed batch that already committed is skipped."""

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{path}/batch={batch_id}"
        spark = batch.sparkSession
        jvm = spark.sparkContext._jvm
        fs = jvm.org.apache.hadoop.fs.Path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{target}/_SUCCESS")):
            return
        change(batch, batch_id).write.mode("append").parquet(target)

    w = df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode(mode)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def latest_per_window(path: str, spark: SparkSession) -> DataFrame:
    """The last emitted row of each window from ``versioned_batches`` output."""
    rows = spark.read.parquet(path)
    return latest_per_key(rows, "window_start", [F.col("batch").desc()]).drop("batch")
