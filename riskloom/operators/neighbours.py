"""Exact k-nearest neighbours when all but one coordinate take few values.

Points are grouped into cells by their discrete coordinates. Inside a cell
the distance to a query grows with the gap in the one continuous
coordinate, so the query's nearest points in that cell are among the few
just below and just above it in that coordinate's order. The running count
of points before the query gives its rank position; the candidates are
fetched with an equi-join on (cell, rank). Every query first searches its own
cell. The ``k``-th distance found there rules out all cells that lie farther
away, which in a large table are nearly all of them. Of the points at one place only the
``k + 1`` with the smallest ids can be anyone's neighbours, so the nearest
``2 * k + 1`` of those on each side hold the exact result, whatever the ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.sequence import prefix_sums
from riskloom.sources.sinks import stored


def cell_knn(
    points: DataFrame,
    id_col: str,
    value: str,
    discrete: Sequence[str],
    k: int = 5,
) -> DataFrame:
    """For every point, its ``k`` nearest other points: ``id, neighbour_id, distance, nn_rank``.

    ``value`` is the continuous coordinate; ``discrete`` are the coordinates
    that define the cells. Ties at equal distance go to the smaller id.
    """
    discrete = list(discrete)
    pts = points.select(F.col(id_col).alias("_id"), F.col(value).cast("double").alias("_v"), *[F.col(c).cast("double").alias(c) for c in discrete])
    pts = stored(pts.withColumn("_cell", F.to_json(F.struct(*discrete))), "neighbour_points")
    place = Window.partitionBy("_cell", "_v").orderBy("_id")
    refs = pts.withColumn("_at", F.row_number().over(place)).where(F.col("_at") <= k + 1).select("_cell", "_v", "_id")
    # Zero, but NULL where a coordinate is missing: such distances are unknown.
    at_home = sum((F.col(c) - F.col(c) for c in discrete), F.lit(0.0))
    own = stored(_nearest_in_cells(pts.select("_cell", "_v", "_id", at_home.alias("_apart")), refs, k), "neighbours_in_cell")
    limits = own.groupBy("_q").agg(F.when(F.count(F.lit(1)) == k, F.max("distance")).alias("_limit"))
    cells = pts.select(F.col("_cell").alias("_other"), *[F.col(c).alias(f"_c_{c}") for c in discrete]).distinct()
    apart = sum((F.pow(F.col(f"_c_{c}") - F.col(c), 2) for c in discrete), F.lit(0.0))
    # Without a limit, or where a coordinate is missing, nothing rules a cell out.
    near = (F.col("_other") != F.col("_cell")) & ~F.coalesce(F.sqrt(apart) > F.col("_limit"), F.lit(False))
    probes = pts.join(limits, F.col("_id") == F.col("_q"), "left").join(F.broadcast(cells), near)  # few cells, and fewer within the limit
    others = _nearest_in_cells(probes.select(F.col("_other").alias("_cell"), "_v", "_id", apart.alias("_apart")), refs, k)
    found = own.unionByName(others).select(F.col("_q").alias(id_col), "neighbour_id", "distance")
    w = Window.partitionBy(id_col).orderBy("distance", "neighbour_id")
    return found.withColumn("nn_rank", F.row_number().over(w)).where(F.col("nn_rank") <= k)


def _nearest_in_cells(probes: DataFrame, refs: DataFrame, k: int) -> DataFrame:
    """``_q, neighbour_id, distance``: the ``k`` nearest ``refs`` of each probe in the cell it searches.

    ``_apart`` is the squared distance between the probe's own cell and the searched one.
    """
    probes = stored(probes, "neighbour_probes")
    both = refs.select("*", F.lit(None).cast("double").alias("_apart"), F.lit(1).alias("_kind")).unionByName(probes.withColumn("_kind", F.lit(0)))
    ranked = stored(prefix_sums(both, ["_cell"], {"n": F.col("_kind").cast("long")}, ["_v", "_id", "_kind"], bucket_us=1, prefix="_r_"), "neighbour_ranks")
    ref_rank = ranked.where(F.col("_kind") == 1).select("_cell", F.col("_r_n").alias("_rank"), F.col("_id").alias("neighbour_id"), F.col("_v").alias("_nv"))
    wanted = ranked.where(F.col("_kind") == 0).select("_cell", "_apart", F.col("_id").alias("_q"), F.col("_v").alias("_qv"), F.explode(F.sequence(F.col("_r_n") - 2 * k - 1, F.col("_r_n") + 2 * k + 2)).alias("_rank"))
    cand = wanted.where(F.col("_rank") >= 1).join(ref_rank, ["_cell", "_rank"]).where(F.col("neighbour_id") != F.col("_q"))
    cand = cand.select("_cell", "_q", "neighbour_id", F.sqrt(F.pow(F.col("_nv") - F.col("_qv"), 2) + F.col("_apart")).alias("distance"))
    w = Window.partitionBy("_cell", "_q").orderBy("distance", "neighbour_id")
    return cand.withColumn("_at", F.row_number().over(w)).where(F.col("_at") <= k).select("_q", "neighbour_id", "distance")
