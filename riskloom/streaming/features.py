"""Per-customer history features on the live request stream.

A request that arrives late changes the features of the customer's later
requests, so a row's features are only final for what has arrived so far.
Each micro-batch therefore recomputes the rows it can change: those of its
customers from the earliest new request on. It reads the customers' history
from the stored requests and uses the look-back operators of the batch jobs,
which split a busy customer by day. The newest version of a row counts.

The stored requests and the stream's checkpoint are the whole state. Nothing
waits for a watermark, so every request has its row as soon as its batch ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators import features as FE

COLUMNS = ["transaction_id", "customer_id", "event_time", "transaction_amount", "device_id"]


def history_features(requests: DataFrame) -> DataFrame:
    """Device change, counts over a day and a week, seconds since the last request and 7-day mean amount of each row."""
    t = requests.select(
        "transaction_id",
        "customer_id",
        F.col("event_time").alias("timestamp"),
        F.col("transaction_amount").alias("amount"),
        "device_id",
        F.lit(None).cast("string").alias("location"),
        F.lit(None).cast("string").alias("merchant_id"),
    )
    parts = [
        FE.sequence_changes(t).select("transaction_id", "is_new_device"),
        FE.rolling_counts(t, {"txns_last_1d": 1, "txns_last_7d": 7}).drop("customer_id"),
        FE.time_since_last(t).select("transaction_id", "seconds_since_last"),
        FE.trailing_stats(t).select("transaction_id", "avg_amount_7d"),
    ]
    out = requests.select("transaction_id", "customer_id", "event_time")
    for part in parts:
        out = out.join(part, "transaction_id")
    return out


def changed_features(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Features of every stored row that the new rows in ``batch`` can change, their own included."""
    since = batch.groupBy("customer_id").agg(F.min("event_time").alias("_since"))
    rows = stored.select(*COLUMNS).join(since, "customer_id").persist()
    return history_features(rows).join(rows.where(F.col("event_time") >= F.col("_since")).select("transaction_id"), "transaction_id", "left_semi")
