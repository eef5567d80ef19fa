"""The request-scoring pipeline as chained streaming queries.

landing (raw requests) -> ingested (parsed, de-duplicated) and quarantine
-> scored (the score log) -> alerts and hourly overview.

Each stage reads the previous stage's file-sink output as a stream, so
every stage has its own checkpoint and can be restarted on its own. The
model and the stored customer features are fitted in batch from the
transaction history before the first start and saved for every later one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import models as M
from riskloom.operators.encoding import fit_preprocess, model_columns
from riskloom.plans.modeling import load_bundle, save_bundle, weighted_fit_rows
from riskloom.sources import sinks
from riskloom.sources.tables import latest_per_key, load, transactions
from riskloom.streaming import features as SF
from riskloom.streaming import requests as R


@dataclass
class PipelinePaths:
    root: str

    def __getattr__(self, name: str) -> str:
        if name in ("ingested", "quarantine", "scored", "alerts", "overview", "features", "scorer"):
            return f"{self.root}/{name}"
        raise AttributeError(name)

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def fit_scorer(spark: SparkSession, data_dir: str, path: str, history_cutoff: str = "2025-01-01 00:00:00") -> None:
    """Fit preprocessing and a class-weighted forest on the history; save them and the customer features under ``path``."""
    t = transactions(spark, data_dir)
    history = t.where(F.col("timestamp") < F.to_timestamp(F.lit(history_cutoff)))
    cols = sinks.stored(model_columns(history), "model_columns")
    fitted = weighted_fit_rows(cols)
    pre = fit_preprocess(cols)
    feats = sinks.stored(pre.transform(fitted).select("numeric", "active_slots", F.col("is_fraud").cast("double").alias("label"), "weight", "booster_weight"), "fit_features")
    model = M.fit_candidate(M.default_candidates()[0], feats)
    save_bundle(spark, path, pre, model, cols.schema.json(), {"history_cutoff": history_cutoff})
    customers = history.groupBy("customer_id").agg(
        F.avg("amount").alias("avg_amount"),
        F.when(F.count("amount") == 1, F.lit(0.0)).otherwise(F.stddev_samp("amount")).alias("std_amount"),
    )
    customers.write.mode("errorifexists").parquet(f"{path}/customers")


def saved_scorer(spark: SparkSession, data_dir: str, root: str):
    """(scorer, customer features) of the stream, fitted at its first start and loaded at every start.

    A restart so scores the remaining requests as the first run would have.
    """
    if sinks.newest_version(spark, root) is None:
        version = sinks.new_version()
        fit_scorer(spark, data_dir, f"{root}/{version}")
        sinks.commit_version(spark, root, version)
    path = sinks.newest_version(spark, root)
    pre, model = load_bundle(spark, path)
    return (lambda rows: M.score(model, pre.transform(rows))), spark.read.parquet(f"{path}/customers")


def run_ingest(spark: SparkSession, landing_dir: str, out_root: str, files_per_trigger: int = 1) -> PipelinePaths:
    """Ingest what has landed and stop: quarantine malformed requests, keep the first delivery of each transaction."""
    paths = PipelinePaths(out_root)
    valid, bad = R.ingest(R.request_stream(spark, landing_dir, files_per_trigger))
    # An empty first part, so that the table can be read before any request is stored.
    spark.createDataFrame([], valid.schema).write.mode("ignore").parquet(f"{paths.ingested}/batch=-1")

    def first(batch: DataFrame, batch_id: int) -> DataFrame:
        stored = batch.sparkSession.read.parquet(paths.ingested).where(F.col("batch") < batch_id)
        return R.first_deliveries(batch, stored)

    q1 = R.file_sink(bad, paths.quarantine, paths.checkpoint("quarantine"))
    q2 = R.versioned_batches(valid, paths.ingested, paths.checkpoint("ingested"), change=first, mode="append")
    q1.awaitTermination()
    q2.awaitTermination()
    return paths


def run_scoring(spark: SparkSession, paths: PipelinePaths, data_dir: str) -> PipelinePaths:
    """Score the ingested requests, then keep the alerts table and the hourly overview current."""
    scorer, customers = saved_scorer(spark, data_dir, paths.scorer)
    scored = R.score(_ingested_stream(spark, paths), customers, scorer)
    R.file_sink(scored, paths.scored, paths.checkpoint("scored")).awaitTermination()
    scored_stream = spark.readStream.schema(spark.read.parquet(paths.scored).schema).parquet(paths.scored)
    qa = R.file_sink(R.alerts(scored_stream), paths.alerts, paths.checkpoint("alerts"))
    qo = R.versioned_batches(R.overview(scored_stream, "1 hour", "30 days"), paths.overview, paths.checkpoint("overview"))
    qa.awaitTermination()
    qo.awaitTermination()
    return paths


def _ingested_stream(spark: SparkSession, paths: PipelinePaths) -> DataFrame:
    return spark.readStream.schema(spark.read.parquet(paths.ingested).schema).parquet(paths.ingested)


def run(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    out_root: str,
    files_per_trigger: int = 1,
) -> PipelinePaths:
    """Run every stage over what has landed and stop; rerunning resumes from the checkpoints."""
    paths = run_ingest(spark, landing_dir, out_root, files_per_trigger)
    return run_scoring(spark, paths, data_dir)


def run_features(spark: SparkSession, paths: PipelinePaths) -> PipelinePaths:
    """Bring the per-customer history features up to date with the ingested requests and stop."""

    def changed(batch: DataFrame, batch_id: int) -> DataFrame:
        return SF.changed_features(batch, batch.sparkSession.read.parquet(paths.ingested))

    rows = _ingested_stream(spark, paths).select("customer_id", "event_time")
    R.versioned_batches(rows, paths.features, paths.checkpoint("features"), change=changed, mode="append").awaitTermination()
    return paths


def feature_rows(spark: SparkSession, paths: PipelinePaths) -> DataFrame:
    """The newest features of each transaction."""
    return latest_per_key(spark.read.parquet(paths.features), "transaction_id", [F.col("batch").desc()]).drop("batch")


def ingested_rows(spark: SparkSession, paths: PipelinePaths) -> DataFrame:
    """Final ingested requests: one per transaction, the earliest received (then smaller request id)."""
    rows = spark.read.parquet(paths.ingested)
    return latest_per_key(rows, "transaction_id", [F.col("received_at").asc(), F.col("request_id").asc()])


def scored_rows(spark: SparkSession, paths: PipelinePaths) -> DataFrame:
    return spark.read.parquet(paths.scored)


def alert_rows(spark: SparkSession, paths: PipelinePaths) -> DataFrame:
    return spark.read.parquet(paths.alerts)


def overview_rows(spark: SparkSession, paths: PipelinePaths) -> DataFrame:
    return R.latest_per_window(paths.overview, spark).select("window_start", "window_end", "total_scored", "high_alerts", "high_pct")


def quarantine_rows(spark: SparkSession, paths: PipelinePaths) -> DataFrame:
    return spark.read.parquet(paths.quarantine)


def requests_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "payment_requests")
