"""Training features that hold only what was known at the time of each transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators.ordered import ordered_cumsum
from riskloom.operators.sequence import money
from riskloom.plans.common import TXNS_SQL, txns
from riskloom.session import run_dir
from riskloom.sources.sinks import stored
from riskloom.sources.tables import load

ENTITIES = ("customer_id", "device_id", "merchant_id")


def verdict_changes(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``at, change`` with the ids of the transaction, for each time its standing as a known fraud changes by +1 or -1.

    A verdict on a later transaction, or one from before the transaction,
    counts from the transaction's own time on.
    """
    order = Window.partitionBy("transaction_id").orderBy("decided_at", "verdict_id")  # a few verdicts each
    fraud = F.coalesce(F.col("verdict") == 1, F.lit(False)).cast("long")
    steps = verdicts.withColumn("change", fraud - F.coalesce(F.lag(fraud).over(order), F.lit(0))).where("change != 0")
    known = steps.select("transaction_id", "decided_at", "change").join(transactions.select("transaction_id", "timestamp", *ENTITIES), "transaction_id")
    return known.select(F.greatest("timestamp", "decided_at").alias("at"), *ENTITIES, "change")


def known_before(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``entity, id, at`` with the sums of everything that happened, or became known, strictly before ``at``.

    Transactions and changes of verdicts are events on one timeline for each
    customer, device and merchant. Running sums over slices of all timelines
    keep a busy customer or device from filling one task.
    """
    nothing = F.lit(0).cast("long")
    paid = transactions.select(
        F.col("timestamp").alias("at"), *ENTITIES, nothing.alias("change"),
        F.lit(1).cast("long").alias("txns"), F.col("amount").isNotNull().cast("long").alias("amounts"), F.coalesce(money("amount"), F.lit(0)).alias("total"),
    )
    events = paid.unionByName(verdict_changes(transactions, verdicts), allowMissingColumns=True)
    entity = F.explode(F.array(*[F.struct(F.lit(e).alias("entity"), F.col(e).cast("string").alias("id")) for e in ENTITIES]))
    events = events.select("at", "change", "txns", "amounts", "total", entity.alias("e")).select("*", "e.*").where("id IS NOT NULL")
    names = ("txns", "amounts", "total", "change")
    sums = ordered_cumsum(events, "at", {n: F.coalesce(F.col(n), F.lit(0)) for n in names}, ["entity", "id"])
    return sums.select("entity", "id", "at", *[(F.col(f"cum_{n}") - F.col(f"at_{n}")).alias(n) for n in names])


def point_in_time_features(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """History and confirmed frauds of each transaction's customer, device and merchant as known at its time, and its final label."""
    cols = ["transaction_id", "customer_id", "timestamp", "amount"]
    transactions = stored(transactions.select(*cols, "device_id", "merchant_id", "is_fraud"), "point_in_time_transactions")
    before = stored(known_before(transactions, verdicts), "known_before")
    out = transactions
    for e in ENTITIES:
        names = ["change", "txns", "amounts", "total"] if e == "customer_id" else ["change"]
        part = before.where(F.col("entity") == e).select(F.col("id").alias(f"_{e}"), F.col("at").alias(f"_at_{e}"), *[F.col(n).alias(f"{e}_{n}") for n in names])
        out = out.join(part, (F.col(e).cast("string") == F.col(f"_{e}")) & (F.col("timestamp") == F.col(f"_at_{e}")), "left")
    last = verdicts.groupBy("transaction_id").agg(F.max(F.struct("decided_at", "verdict_id", "verdict")).alias("last"))
    out = out.join(last, "transaction_id", "left")
    mean = F.when(F.col("customer_id_amounts") > 0, F.col("customer_id_total").cast("double") / F.col("customer_id_amounts"))
    return out.select(
        *cols,
        F.col("customer_id_txns").alias("prior_txns"),
        mean.alias("prior_avg_amount"),
        (F.col("amount") / (mean + 0.000001)).alias("amount_ratio"),
        *[F.col(f"{e}_change").alias(f"{e[:-3]}_known_frauds") for e in ENTITIES],
        F.coalesce("last.verdict", "is_fraud").alias("label"),
    )


def build_point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature job: the table of leak-free training features, written once."""
    out = f"{run_dir(spark, 'point_in_time_features')}/features"
    point_in_time_features(txns(spark, data_dir), load(spark, data_dir, "verdicts")).write.parquet(out)
    return spark.read.parquet(out)


def _known_frauds_sql(key: str) -> str:
    return f"""CASE WHEN t.{key} IS NOT NULL THEN (
    SELECT count(*) FROM k WHERE k.{key} = t.{key} AND k."timestamp" < t."timestamp" AND k.known < t."timestamp" AND (k.until IS NULL OR k.until >= t."timestamp")) END"""


# k: the spans in which a transaction's latest verdict was fraud.
BUILD_POINT_IN_TIME_FEATURES_SQL = f"""WITH {TXNS_SQL}, v AS (
  SELECT transaction_id, verdict, timezone('UTC', decided_at) AS known, verdict_id FROM verdicts
), k AS (
  SELECT t.customer_id, t.device_id, t.merchant_id, t."timestamp", s.known, s.until FROM (
    SELECT transaction_id, verdict, known, lead(known) OVER (PARTITION BY transaction_id ORDER BY known, verdict_id) AS until FROM v
  ) s JOIN t USING (transaction_id) WHERE s.verdict = 1
), l AS (
  SELECT transaction_id, verdict FROM v QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY known DESC, verdict_id DESC) = 1
), p AS (
  SELECT transaction_id, count(*) OVER w AS n, avg(amount) OVER w AS mean FROM t
  WINDOW w AS (PARTITION BY customer_id ORDER BY "timestamp" RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT t.transaction_id, t.customer_id, t."timestamp", t.amount, p.n, p.mean, t.amount / (p.mean + 0.000001),
  {_known_frauds_sql("customer_id")}, {_known_frauds_sql("device_id")}, {_known_frauds_sql("merchant_id")}, coalesce(l.verdict, t.is_fraud)
FROM t JOIN p USING (transaction_id) LEFT JOIN l USING (transaction_id)"""
