"""Ranks and cumulative sums in value order without a single-partition sort.

``in_slices`` puts rows in order and cuts them into slices of about
``SLICE_ROWS`` rows, so there are more slices, and not larger ones, as a
table grows. Slice totals are small and give each slice its starting offset,
and only the rows of one slice are ever sorted together. ``ranked`` numbers
rows this way, and ``ordered_cumsum`` gives running totals per distinct
value. Exact ROC AUC, average precision and Kolmogorov-Smirnov statistics
are built on it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import checkpoint_dir

SLICE_ROWS = 1_000_000


def in_slices(df: DataFrame, order: Sequence[str | Column], slice_rows: int = SLICE_ROWS) -> DataFrame:
    """``df`` in order, with ``_slice`` (ascending) and ``_place`` within it.

    The rows are checkpointed: a second use, or a task repeated after a lost
    executor, then sees the same slices. Rows that tie in all of ``order``
    share a slice.
    """
    checkpoint_dir(df.sparkSession)
    slices = df.count() // slice_rows + 1
    rows = df.repartitionByRange(slices, *order).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return rows.select("*", F.spark_partition_id().alias("_slice"), place.alias("_place")).checkpoint()


def ranked(df: DataFrame, order: Sequence[str | Column], groups: Sequence[str] = (), name: str = "rank", slice_rows: int = SLICE_ROWS) -> DataFrame:
    """``df`` with each row's place, from 1, in ``order`` within its group; NULL is a group of its own."""
    groups = list(groups)
    rows = in_slices(df, [*groups, *order], slice_rows)
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*groups, "_slice").agg(F.count(F.lit(1)).alias("_rows"), F.min("_place").alias("_first"))
    starts = starts.select(*groups, "_slice", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    r, s = rows.alias("r"), starts.alias("s")
    same = F.col("r._slice") == F.col("s._slice")
    for g in groups:
        same &= F.col(f"r.{g}").eqNullSafe(F.col(f"s.{g}"))
    return r.join(s, same).select(*[F.col(f"r.{c}") for c in df.columns], (F.col("_place") + F.col("_shift")).alias(name))


def ordered_cumsum(
    df: DataFrame,
    value: str,
    weights: Mapping[str, Column],
    groups: Sequence[str] = (),
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Columns: ``*groups, value, at_{w}, cum_{w}`` (cumulative up to and including the value)."""
    groups = list(groups)
    names = list(weights)
    per_value = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(
        *[F.sum(w).alias(f"at_{n}") for n, w in weights.items()]
    )
    rows = in_slices(per_value, [*groups, value], slice_rows).drop("_place")
    totals = rows.groupBy(*groups, "_slice").agg(*[F.sum(f"at_{n}").alias(f"_t_{n}") for n in names])
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_slice", *[F.coalesce(F.sum(f"_t_{n}").over(earlier), F.lit(0)).alias(f"_o_{n}") for n in names])
    upto = Window.partitionBy(*groups, "_slice").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(offsets, [*groups, "_slice"]).select(
        *groups,
        value,
        *[F.col(f"at_{n}") for n in names],
        *[(F.col(f"_o_{n}") + F.sum(f"at_{n}").over(upto)).alias(f"cum_{n}") for n in names],
    )


def ks_statistic(baseline: DataFrame, current: DataFrame, value: str, groups: Sequence[str] = ()) -> DataFrame:
    """Kolmogorov-Smirnov statistic between one baseline sample and each group of ``current``.

    The baseline distribution function is evaluated at every distinct
    current value (and just below it); between two current values the
    difference is largest at one of those points, so this is exact.
    Returns ``*groups, statistic, baseline_rows, current_rows``.
    """
    groups = list(groups)
    base = baseline.select(F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    cur = current.select(*groups, F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    probes = cur.select("v").distinct()
    both = base.select("v", F.lit(1).cast("long").alias("w")).unionByName(probes.select("v", F.lit(0).cast("long").alias("w")))
    fb = ordered_cumsum(both, "v", {"b": F.col("w")})
    nb = base.agg(F.count(F.lit(1)).alias("nb"))
    fw = ordered_cumsum(cur, "v", {"c": F.lit(1).cast("long")}, groups)
    nw = cur.groupBy(*groups).agg(F.count(F.lit(1)).alias("nw")) if groups else cur.agg(F.count(F.lit(1)).alias("nw"))
    j = fw.join(fb, "v", "inner").crossJoin(nb)  # one-row side
    j = j.join(nw, groups, "inner") if groups else j.crossJoin(nw)
    d1 = F.abs(F.col("cum_b") / F.col("nb") - F.col("cum_c") / F.col("nw"))
    d2 = F.abs((F.col("cum_b") - F.col("at_b")) / F.col("nb") - (F.col("cum_c") - F.col("at_c")) / F.col("nw"))
    stat = j.groupBy(*groups).agg(F.max(F.greatest(d1, d2)).alias("statistic"), F.first("nb").alias("baseline_rows"), F.first("nw").alias("current_rows"))
    return stat


def js_divergence(baseline: DataFrame, current: DataFrame, value: Column, groups: Sequence[str] = ()) -> DataFrame:
    """Jensen-Shannon divergence (base 2) between value shares; NULL counts as its own value."""
    groups = list(groups)
    b = baseline.select(value.alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("nb_v"))
    c = current.select(*groups, value.alias("v")).groupBy(*groups, "v").agg(F.count(F.lit(1)).alias("nc_v"))
    bt = b.agg(F.sum("nb_v").alias("nb"))
    ct = c.groupBy(*groups).agg(F.sum("nc_v").alias("nc")) if groups else c.agg(F.sum("nc_v").alias("nc"))
    keys = c.select(*groups).distinct() if groups else None
    bx = b.crossJoin(keys) if groups else b
    # NULL-safe match on the value itself.
    full = bx.alias("x").join(
        c.alias("y"),
        [F.col(f"x.{g}") == F.col(f"y.{g}") for g in groups] + [F.col("x.v").eqNullSafe(F.col("y.v"))],
        "full_outer",
    ).select(
        *[F.coalesce(F.col(f"x.{g}"), F.col(f"y.{g}")).alias(g) for g in groups],
        F.coalesce(F.col("nb_v"), F.lit(0)).alias("nb_v"),
        F.coalesce(F.col("nc_v"), F.lit(0)).alias("nc_v"),
    )
    full = full.crossJoin(bt)  # one-row side
    full = full.join(ct, groups, "inner") if groups else full.crossJoin(ct)
    p = F.col("nb_v") / F.col("nb")
    q = F.col("nc_v") / F.col("nc")
    m = (p + q) / 2
    term = F.when(p > 0, 0.5 * p * F.log2(p / m)).otherwise(0.0) + F.when(q > 0, 0.5 * q * F.log2(q / m)).otherwise(0.0)
    return full.groupBy(*groups).agg(F.sum(term).alias("statistic"), F.first("nb").alias("baseline_rows"), F.first("nc").alias("current_rows"))
