"""Distributed ranks and running sums against plain Python, with many slices."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from riskloom.operators.ordered import ordered_cumsum, ranked


def _rows():
    rng = random.Random(3)
    return [(i, rng.choice(["a", "b", "b", "b", None]), rng.choice([None, *range(40)])) for i in range(500)]


def test_ranks_equal_sorted_places(spark):
    rows = _rows()
    got = ranked(spark.createDataFrame(rows, "id long, kind string, v int"), [F.desc("v"), "id"], ["kind"], slice_rows=60).collect()
    want = {}
    for kind in ("a", "b", None):
        own = sorted((r for r in rows if r[1] == kind), key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))
        want |= {r[0]: i + 1 for i, r in enumerate(own)}
    assert {r.id: r["rank"] for r in got} == want and len(got) == len(rows)
    assert ranked(spark.createDataFrame([], "id long"), ["id"]).count() == 0


def test_running_sums_do_not_depend_on_slices(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, kind string, v int").where("kind IS NOT NULL")
    want = {
        (k, v): (sum(r[1:] == (k, v) for r in rows), sum(r[1] == k and r[2] is not None and r[2] <= v for r in rows))
        for _, k, v in rows
        if k is not None and v is not None
    }
    for slice_rows in (7, 1_000_000):
        got = ordered_cumsum(df, "v", {"n": F.lit(1)}, ["kind"], slice_rows).collect()
        assert {(r.kind, r.v): (r.at_n, r.cum_n) for r in got} == want
