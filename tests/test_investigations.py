"""Fraud rings, the score-log audit and point-in-time features on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from riskloom.plans.point_in_time import point_in_time_features

START = dt.datetime(2024, 8, 1)


def _at(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


def test_later_facts_change_only_labels(spark):
    rng = random.Random(12)
    txns = [(i, rng.randrange(3), _at(rng.randrange(60)), rng.choice([None, 5.0, 7.5]), rng.choice([None, "d", "e"]), "m", 0) for i in range(80)]
    verdicts = [(v, rng.randrange(80), rng.choice([0, 1]), _at(rng.randrange(-5, 90))) for v in range(120)]
    t = spark.createDataFrame(txns, "transaction_id long, customer_id long, timestamp timestamp, amount double, device_id string, merchant_id string, is_fraud int")
    v = spark.createDataFrame(verdicts, "verdict_id long, transaction_id long, verdict int, decided_at timestamp")
    now = F.lit(_at(30))
    full = point_in_time_features(t, v).where(F.col("timestamp") <= now).drop("label").collect()
    early = point_in_time_features(t.where(F.col("timestamp") <= now), v.where(F.col("decided_at") < now)).drop("label").collect()
    assert sorted(map(tuple, full), key=lambda r: r[0]) == sorted(map(tuple, early), key=lambda r: r[0])
    assert any(r.customer_known_frauds > 0 for r in full) and any(r.device_known_frauds is None for r in full)
