"""Request streams over several micro-batches: redeliveries, late requests and restarts. All requests are made up."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from riskloom.plans import monitoring
from riskloom.session import job_root, run_dir
from riskloom.sources.sinks import read_snapshot
from riskloom.sources.tables import REQUESTS_SCHEMA
from riskloom.streaming import features as SF
from riskloom.streaming import pipeline as P
from tests.conftest import data_root


def _land(spark, root, name, rows):
    """One landing file; ``rows`` are (request id, minute received, transaction, customer, day, amount, device)."""
    data = []
    for request, minute, txn, customer, day, amount, device in rows:
        payload = {
            "transaction_id": txn, "customer_id": f"C{customer}", "timestamp": f"2025-01-{day:02d}T10:00:00", "transaction_amount": amount,
            "merchant_id": "m", "merchant_category": "Food", "device_id": device, "channel": "Web", "location": "Here",
        }
        data.append((request, minute, json.dumps(payload)))
    raw = spark.createDataFrame(data, "request_id long, minute int, payload string")
    raw = raw.withColumn("received_at", F.timestamp_seconds(F.lit(1_738_000_000) + F.col("minute") * 60))
    raw.select(*[F.col(f.name).cast(f.dataType) for f in REQUESTS_SCHEMA.fields]).coalesce(1).write.parquet(f"{root}/landing/{name}")


def test_first_delivery_stays_and_late_requests_change_later_features(spark):
    root = run_dir(spark, "stream_case")
    _land(spark, root, "a", [(3, 5, 1, 7, 10, 10.0, "x"), (2, 1, 1, 7, 10, 10.0, "x"), (1, 1, 1, 7, 10, 10.0, "x"), (4, 6, 2, 7, 14, 20.0, "x")])
    paths = P.run_features(spark, P.run_ingest(spark, f"{root}/landing", f"{root}/out"))
    assert {r["transaction_id"]: r["request_id"] for r in spark.read.parquet(paths.ingested).collect()} == {1: 1, 2: 4}
    before = {r["transaction_id"]: r for r in P.feature_rows(spark, paths).collect()}
    assert before[2]["seconds_since_last"] == 4 * 86400 and before[2]["is_new_device"] == 0

    # A redelivery and a request that belongs between the two stored ones.
    _land(spark, root, "b", [(5, 9, 2, 7, 14, 20.0, "x"), (6, 9, 3, 7, 12, 60.0, "y")])
    for _ in range(2):  # the second start finds nothing new
        P.run_features(spark, P.run_ingest(spark, f"{root}/landing", f"{root}/out"))
    assert {r["transaction_id"]: r["request_id"] for r in spark.read.parquet(paths.ingested).collect()} == {1: 1, 2: 4, 3: 6}
    after = {r["transaction_id"]: r for r in P.feature_rows(spark, paths).collect()}
    assert after[3]["seconds_since_last"] == 2 * 86400 and after[3]["txns_last_7d"] == 1
    assert after[2]["seconds_since_last"] == 2 * 86400 and after[2]["is_new_device"] == 1 and after[2]["avg_amount_7d"] == 35.0
    whole = {r["transaction_id"]: r for r in SF.history_features(spark.read.parquet(paths.ingested)).collect()}
    assert all(after[k][c] == whole[k][c] for k in whole for c in whole[k].asDict())


def test_merged_tables_are_stored_and_stay_the_same_on_a_rerun(spark):
    folder = os.path.join(data_root(), "sf0.001")
    for job, name in ((monitoring.attach_verdicts, "labelled_score_log"), (monitoring.append_training_data, "training_data")):
        returned = job(spark, folder)
        once = read_snapshot(spark, job_root(spark, name))
        assert once.count() == returned.count() > 0
        job(spark, folder)
        again = read_snapshot(spark, job_root(spark, name))
        assert again.inputFiles() != once.inputFiles()
        assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()
