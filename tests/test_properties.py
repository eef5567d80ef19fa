"""Hand-worked cases and properties of operators that have no reference SQL."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators import evaluation as EV
from riskloom.operators import features as FE
from riskloom.operators import neighbours
from riskloom.operators import sampling as S
from riskloom.operators.neighbours import cell_knn
from riskloom.operators.quantiles import approx_quantiles, exact_quantiles
from riskloom.operators.sequence import DAY_US, prefix_sums, previous_rows, trailing_sums, with_order
from riskloom.plans import  reports
from tests.conftest import data_root

SEQ_SCHEMA = (
    "transaction_id long, customer_id long, timestamp timestamp, amount double, device_id string, location string, "
    "merchant_id string"
)


def _seq_rows(spark):
    """Seven made-up transactions: rows 4 and 5 tie, and both fall exactly seven days after row 1."""
    t = dt.datetime
    rows = [
        (1, 1, t(2024, 1, 1, 0, 0), 10.0, "A", "X", "M1"),
        (2, 1, t(2024, 1, 1, 5, 0), 10.0, "A", "X", "M1"),
        (3, 1, t(2024, 1, 6, 22, 0), 10.0, "B", "X", "M2"),
        (4, 1, t(2024, 1, 8, 0, 0), 10.0, "A", "Y", "M1"),
        (5, 1, t(2024, 1, 8, 0, 0), 10.0, "A", "Y", None),
        (6, 1, t(2024, 1, 31, 23, 0), 70.0, "A", "X", "M3"),
        (7, 2, t(2024, 1, 7, 12, 0), 50.0, "B", "Y", "M2"),
    ]
    return spark.createDataFrame(rows, SEQ_SCHEMA)


def test_hand_worked_sequence_flags(spark):
    df = _seq_rows(spark)
    got = {r["transaction_id"]: r for r in FE.sequence_changes(df).collect()}
    assert [got[i]["is_new_device"] for i in range(1, 8)] == [1, 0, 1, 1, 0, 0, 1]
    assert [got[i]["is_new_location"] for i in range(1, 8)] == [1, 0, 0, 1, 0, 1, 1]
    counts = {r["transaction_id"]: r for r in FE.rolling_counts(df).collect()}
    assert [counts[i]["txns_last_7d"] for i in range(1, 8)] == [0, 1, 2, 2, 3, 0, 0]
    assert [counts[i]["txns_last_30d"] for i in range(1, 8)] == [0, 1, 2, 3, 4, 3, 0]


def test_hand_worked_deviation_flags(spark):
    df = _seq_rows(spark)
    got = {r["transaction_id"]: r for r in FE.amount_deviation(df, k=2.0).collect()}
    assert got[6]["is_high_deviation"] == 1
    assert abs(got[1]["std_amount"] - 24.494897) < 1e-6
    assert got[7]["std_amount"] == 0.0 and got[7]["is_high_deviation"] == 0


def test_weekday_report_has_seven_rows(spark):
    df = _seq_rows(spark).withColumn("is_fraud", F.lit(0))
    rows = reports.R.fraud_by_weekday(df).orderBy("weekday").collect()
    assert [r["day_name"] for r in rows][:2] == ["Monday", "Tuesday"]
    assert len(rows) == 7
    assert rows[1]["txns"] is None and rows[3]["txns"] is None and rows[4]["txns"] is None


def test_previous_rows_cross_buckets_and_hot_key(spark):
    """A customer with many rows per day: neighbours must be found across day buckets."""
    # Made-up rows for the test: one hot customer and a few small ones, some NULL devices.
    rng = np.random.default_rng(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        cust = 1 if i % 3 else int(rng.integers(2, 20))
        ts = base + dt.timedelta(minutes=int(rng.integers(0, 60 * 24 * 20)))
        dev = None if i % 11 == 0 else f"d{int(rng.integers(0, 4))}"
        rows.append((i, cust, ts, float(rng.integers(0, 100)), dev, "X", None))
    df = with_order(spark.createDataFrame(rows, SEQ_SCHEMA))
    got = {r["transaction_id"]: (r["prev2_device_id"], r["prev2__exists"]) for r in previous_rows(df, ["customer_id"], ["device_id"], k=2).collect()}
    pdf = df.toPandas().sort_values(["customer_id", "_t", "transaction_id"])
    for _, grp in pdf.groupby("customer_id"):
        ids, devs = grp["transaction_id"].tolist(), grp["device_id"].tolist()
        for j, i in enumerate(ids):
            assert got[i][0] == (devs[j - 2] if j >= 2 else None)
            assert (got[i][1] == 1) == (j >= 2)
    sums = {r["transaction_id"]: r["w_n"] for r in trailing_sums(df, ["customer_id"], {"n": F.lit(1).cast("long")}, {"w": 3 * DAY_US}).collect()}
    for _, grp in pdf.groupby("customer_id"):
        recs = list(zip(grp["_t"], grp["transaction_id"]))
        for j, (tj, i) in enumerate(recs):
            want = sum(1 for tk, _ in recs[:j] if tk > tj - 3 * DAY_US)
            assert sums[i] == want


def test_bucketed_quantiles_equal_in_memory_path(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 1013).cast("double").alias("x"), (F.col("id") % 3).alias("g"))
    a = sorted(exact_quantiles(df, "x", [0.1, 0.5, 0.99], ["g"], in_memory_limit=0).select("g", "q", "value").collect())
    b = sorted(exact_quantiles(df, "x", [0.1, 0.5, 0.99], ["g"]).select("g", "q", "value").collect())
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def test_approx_quantile_rank_error(spark):
    df = spark.range(0, 20000).select(((F.col("id") * 7919) % 20000).cast("double").alias("x"))
    for r in approx_quantiles(df, "x", [0.5, 0.95, 0.99]).collect():
        assert abs(r["value"] - r["q"] * 20000) <= 0.01 * 20000


def test_score_example_metrics(spark):
    pairs = spark.createDataFrame(
        [(0.9, 1), (0.8, 0), (0.8, 1), (0.7, 1), (0.5, 0), (0.1, 0)], "score double, label int"
    )
    c = EV.confusion(pairs, 0.7).collect()[0]
    assert (c["tp"], c["fp"], c["fn"], c["tn"]) == (2, 1, 1, 2)
    assert abs(EV.roc_auc(pairs).collect()[0]["roc_auc"] - 0.833333) < 1e-6
    assert abs(EV.average_precision(pairs).collect()[0]["average_precision"] - 0.805556) < 1e-6
    one_class = spark.createDataFrame([(0.3, 0), (0.6, 0)], "score double, label int")
    assert EV.roc_auc(one_class).collect()[0]["roc_auc"] is None


def test_class_weights_example(spark):
    df = spark.createDataFrame([(i, 1 if i < 2 else 0) for i in range(10)], "transaction_id long, is_fraud int")
    got = {r["is_fraud"]: r for r in S.class_weights(df).collect()}
    assert got[0]["weight"] == 0.625 and got[1]["weight"] == 2.5
    assert got[0]["booster_weight"] == 1.0 and got[1]["booster_weight"] == 2.5


def test_cell_knn_matches_brute_force(spark):
    # Made-up points for the test.
    rng = np.random.default_rng(3)
    pts = [(i, float(rng.normal()), float(rng.integers(0, 3)), float(rng.integers(0, 2))) for i in range(120)]
    pts += [(200 + i, 0.5, 1.0, 1.0) for i in range(3)]  # a few exact duplicates
    df = spark.createDataFrame(pts, "id long, a double, h double, d double")
    got = {(r["id"], r["nn_rank"]): r["neighbour_id"] for r in cell_knn(df, "id", "a", ["h", "d"], 5).collect()}
    x = np.array([p[1:] for p in pts])
    ids = np.array([p[0] for p in pts])
    for i in range(len(pts)):
        dist = np.sqrt(((x - x[i]) ** 2).sum(1))
        dist[i] = np.inf
        order = np.lexsort((ids, dist))[:5]
        assert [got[(ids[i], r + 1)] for r in range(5)] == [int(ids[j]) for j in order]


def test_cell_knn_leaves_cells_beyond_the_nearest_points_alone(spark, monkeypatch):
    # Made-up points for the test: 40 cells of 30 points, each point with near ones in its own cell.
    pts = spark.range(1200).select("id", (F.floor(F.col("id") / 40) / 100).alias("a"), (F.col("id") % 40).alias("h"))
    counted = []
    monkeypatch.setattr(neighbours, "prefix_sums", lambda df, *args, **kw: counted.append(df.count()) or prefix_sums(df, *args, **kw))
    assert neighbours.cell_knn(pts, "id", "a", ["h"], 5).count() == 6000
    assert sum(counted) < 5 * 1200


def test_profile_deduplicates_the_transactions_once(spark, monkeypatch):
    read, txns = [], reports.txns
    monkeypatch.setattr(reports, "txns", lambda *args: read.append(args) or txns(*args))
    assert reports.profile_transactions(spark, os.path.join(data_root(), "sf0.001")).count() == 1
    assert len(read) == 1


def test_function_stage_round_trips_in_a_pipeline(spark, tmp_path):
    from pyspark.ml import Pipeline, PipelineModel

    from riskloom.operators.features import time_parts
    from riskloom.operators.stages import FunctionStage

    df = _seq_rows(spark)
    model = Pipeline(stages=[FunctionStage.of(time_parts)]).fit(df)
    path = str(tmp_path / "pipeline")
    model.save(path)
    again = PipelineModel.load(path)
    assert sorted(map(tuple, again.transform(df).collect())) == sorted(map(tuple, model.transform(df).collect()))


def test_csv_export_reads_back_with_declared_schema(spark, tmp_path):
    from riskloom.sources.tables import TXNS_SCHEMA, load, read_csv_table

    raw = load(spark, os.path.join(data_root(), "odd"), "txns")
    flat = raw.select(
        *[F.col(f.name) for f in TXNS_SCHEMA.fields if f.name not in ("geo",)],
        F.col("geo.lat").alias("lat"),
        F.col("geo.lon").alias("lon"),
    )
    path = str(tmp_path / "txns_csv")
    flat.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(path)
    back = read_csv_table(spark, path, "txns")
    assert back.schema == TXNS_SCHEMA
    assert back.count() == raw.count()
    assert back.where(F.col("geo").isNull()).count() == raw.where(F.col("geo").isNull() | (F.col("geo.lat").isNull() & F.col("geo.lon").isNull())).count()
    cols = ["transaction_id", "timestamp", "amount", "location", "is_fraud", "ingested_at"]
    assert sorted(map(tuple, back.select(*cols).collect()), key=repr) == sorted(map(tuple, raw.select(*cols).collect()), key=repr)


def test_quantiles_of_a_null_group_agree_on_both_paths(spark):
    from riskloom.operators.quantiles import exact_quantiles

    rows = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 5.0), ("b", None)], "g string, v double")
    for limit in (0, 1000):
        found = {r.g: r.value for r in exact_quantiles(rows, "v", [0.5], ["g"], in_memory_limit=limit).collect()}
        assert found == {None: 2.0, "a": 5.0, "b": None}


def test_quantiles_are_exact_where_a_sketch_narrows_them(spark):
    x = [float(i * 7919 % 200_003) ** 1.5 if i % 3 else float(i % 11) for i in range(200_000)]
    rows = spark.createDataFrame(pd.DataFrame({"v": x})).repartition(16)
    qs = [0.0, 0.01, 0.25, 0.5, 0.9, 0.999, 1.0]
    plan = exact_quantiles(rows, "v", qs, in_memory_limit=0, small=1000)
    found = {r.q: r.value for r in plan.collect()}
    assert np.allclose([found[q] for q in qs], np.quantile(x, qs), rtol=1e-12)
    assert "filter(bounds" not in plan._jdf.queryExecution().toString(), "every row is compared with a list of bounds"
