"""Properties of the training, scoring and unsupervised jobs on the smallest sample."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from riskloom.operators import anomaly, models, sampling
from riskloom.plans.common import txns
from riskloom.session import run_dir
from tests.conftest import data_root


def _small():
    return os.path.join(data_root(), "sf0.001")


def test_neighbour_classifier_equals_brute_force_and_reloads(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(rng.integers(0, 4)), float(rng.integers(0, 4))], sorted({2 + int(s) for s in rng.integers(0, 3, 2)}), float(rng.random() < 0.4)) for i in range(80)]
    data = spark.createDataFrame(rows, "transaction_id long, numeric array<double>, active_slots array<int>, label double")
    candidate = [c for c in models.default_candidates() if c.name == "knn"][0]
    model = models.fit_candidate(candidate, data.where("transaction_id < 60").withColumn("weight", F.lit(1.0)))
    path = f"{run_dir(spark, 'neighbour_model')}/model"
    model.write().save(path)
    got = {r.transaction_id: r.score for r in models.score(type(model).load(path), data).collect()}

    def dense(r):
        return np.array(r[1] + [float(s in r[2]) for s in range(2, 5)])

    for r in rows:
        near = sorted(rows[:60], key=lambda x: (round(float(np.square(dense(x) - dense(r)).sum()), 9), x[0]))[:5]
        assert abs(got[r[0]] - np.mean([x[3] for x in near])) < 1e-12


def test_quotas_hold_where_many_rows_share_a_key(spark):
    rows = spark.range(3000).selectExpr("id % 700 AS transaction_id", "CASE WHEN id % 10 > 0 THEN CAST(id % 2 AS INT) END AS is_fraud")
    for label in (0, 1):
        ids = [r.transaction_id for r in rows.where(F.col("is_fraud") == label).orderBy(F.xxhash64(F.lit(42), "transaction_id")).collect()]
        quota = int(0.2 * len(ids) + 0.5)
        expected = [i for i in ids[:quota] if i != ids[quota]]
        got = sampling.stratified_split(rows).where((F.col("is_fraud") == label) & (F.col("split") == "test")).collect()
        assert sorted(r.transaction_id for r in got) == sorted(expected)


def test_approx_distinct_within_five_percent(spark):
    from riskloom.plans import reports

    d = os.path.join(data_root(), "sf0.01")
    exact = {r["column_name"]: r["distinct_count"] for r in reports.distinct_counts(spark, d).collect()}
    approx = {r["column_name"]: r["approx_distinct"] for r in reports.approx_distinct_counts(spark, d).collect()}
    assert set(exact) == set(approx)
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.05 * n


def test_isolation_scores_stand_amounts_that_are_not_numbers(spark):
    x = [float("nan") if i % 7 == 0 else float(i % 50) for i in range(2000)]
    rows = spark.createDataFrame([(i, v, 1.0) for i, v in enumerate(x)], "transaction_id long, amount double, same double")
    forest = anomaly.fit_forest(rows, ["amount", "same"], 20, 64)
    scores = anomaly.score_forest(rows, forest, ["amount", "same"], 64).collect()
    assert len(scores) == 2000 and all(0.0 < r["anomaly_score"] <= 1.0 for r in scores)
