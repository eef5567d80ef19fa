"""Exact and approximate quantiles that stay distributed.

Spark's ``percentile`` keeps every distinct value of a group in one task's
memory. That is fine for a column with few distinct values (hours, labels)
but not for amounts over a very large table. ``exact_quantiles`` instead:

1. finds a narrow range of values around each wanted rank from a mergeable
   sketch, whose error in ranks is bounded,
2. counts the rows below each range and the distinct values within it,
3. sorts only the values within the ranges to read those at the exact ranks.

Results equal linear interpolation at position ``q * (n - 1)`` of the sorted
non-null values, as in ``percentile`` or DuckDB's ``quantile_cont``.
Group columns should be low-cardinality (labels, splits).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Above this many distinct values in a group, quantiles take the narrowed path.
IN_MEMORY_DISTINCT_LIMIT = 100_000
# The sketch errs by at most one in ACCURACY of the ranks; ranges reach SLACK times as far to both sides.
ACCURACY, SLACK = 10_000, 5
# A group with no more rows is one range, as a few ranks of slack would not cover rounding.
SMALL = 100_000


def exact_quantiles(
    df: DataFrame,
    value: str,
    qs: Sequence[float],
    groups: Sequence[str] = (),
    in_memory_limit: int = IN_MEMORY_DISTINCT_LIMIT,
    small: int = SMALL,
) -> DataFrame:
    """One row per group and ``q``: columns ``*groups, q, value``; NULL value when a group has none.

    A first small pass estimates the distinct values per group. When every
    group is under ``in_memory_limit`` (with a 5% margin for the estimate)
    Spark's ``percentile`` is used, whose per-group state is one count per
    distinct value; otherwise the narrowed path bounds every task's memory.
    """
    groups = list(groups)
    v0 = df.select(*groups, F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    est = (v0.groupBy(*groups) if groups else v0.groupBy()).agg(F.approx_count_distinct("v", 0.02).alias("d"))
    largest = est.agg(F.max("d")).collect()[0][0] or 0  # one number
    if largest * 1.05 <= in_memory_limit:
        return _percentile_path(df, value, qs, groups)
    if not groups:
        return _narrowed_path(df, value, qs, groups, small)
    # As fields of one struct, NULL group values are equal in joins.
    one = df.select(F.struct(*groups).alias("_group"), F.col(value).alias("_value"))
    return _narrowed_path(one, "_value", qs, ["_group"], small).select("_group.*", "qi", "q", "value")


def _percentile_path(df: DataFrame, value: str, qs: Sequence[float], groups: list[str]) -> DataFrame:
    spark = df.sparkSession
    v = df.select(*groups, F.col(value).cast("double").alias("v"))
    arr = (v.groupBy(*groups) if groups else v.groupBy()).agg(
        F.percentile(F.col("v"), [float(q) for q in qs]).alias("vals")
    )
    grid = spark.createDataFrame([(i, float(q)) for i, q in enumerate(qs)], "qi int, q double")
    out = arr.crossJoin(grid)  # the grid has one row per wanted quantile
    return out.select(*groups, "qi", "q", F.element_at("vals", F.col("qi") + 1).alias("value"))


def _narrowed_path(df: DataFrame, value: str, qs: Sequence[float], groups: list[str], small: int) -> DataFrame:
    v = df.select(*groups, F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    wanted = range(len(qs))
    # The sketch has no order for NaN, which is the largest value everywhere else.
    ends = [min(1.0, max(0.0, q + side * SLACK / ACCURACY)) for q in qs for side in (-1, 1)]
    sketch = F.percentile_approx(F.nanvl("v", F.lit(math.inf)), ends, ACCURACY)
    bounds = v.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), sketch.alias("ends"))
    low = [F.when(F.col("n") > small, F.col("ends")[2 * i]).otherwise(-math.inf) for i in wanted]
    high = [F.when((F.col("n") > small) & (F.col("ends")[2 * i + 1] < math.inf), F.col("ends")[2 * i + 1]).otherwise(math.nan) for i in wanted]
    bounds = bounds.select(*groups, "n", *[c.alias(f"l{i}") for i, c in enumerate(low)], *[c.alias(f"h{i}") for i, c in enumerate(high)])
    held = F.broadcast(bounds)  # one row per group
    near = v.join(held, groups) if groups else v.crossJoin(held)
    inside = [(F.col("v") >= F.col(f"l{i}")) & (F.col("v") <= F.col(f"h{i}")) for i in wanted]
    # Values near no wanted rank are only counted: one row for each group and place between the ranges.
    near = near.select(*groups, "n", *[(F.col("v") < F.col(f"l{i}")).alias(f"b{i}") for i in wanted], *[c.alias(f"i{i}") for i, c in enumerate(inside)], F.when(reduce(or_, inside), F.col("v")).alias("v"))
    marks = [f"{kind}{i}" for kind in "bi" for i in wanted]
    counts = near.groupBy(*groups, "n", *marks, "v").agg(F.count(F.lit(1)).alias("c"))
    each = F.array(*[F.struct(F.lit(i).alias("qi"), F.lit(float(q)).alias("q"), F.col(f"b{i}").alias("before"), F.col(f"i{i}").alias("inside")) for i, q in enumerate(qs)])
    rows = counts.select(*groups, "n", "v", "c", F.explode(each).alias("t")).select(*groups, "n", "v", "c", "t.*").where("before OR inside")
    # All that lies before a range is one row without a value, which sorts first.
    rows = rows.groupBy(*groups, "n", "qi", "q", F.when(F.col("inside"), F.col("v")).alias("v")).agg(F.sum("c").alias("c"))
    upto = Window.partitionBy(*groups, "qi").orderBy(F.col("v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    pos = F.col("q") * (F.col("n") - 1)
    rows = rows.withColumn("end", F.sum("c").over(upto)).withColumn("lo", F.floor(pos)).withColumn("frac", pos - F.floor(pos))
    at = lambda rank: F.min(F.when(F.col("end") > rank, F.col("v")))
    found = rows.groupBy(*groups, "qi").agg(at(F.col("lo")).alias("a"), at(F.least(F.col("lo") + 1, F.col("n") - 1)).alias("b"), F.max("frac").alias("frac"))
    exact = F.when((F.col("frac") == 0) | (F.col("a") == F.col("b")), F.col("a")).otherwise(F.col("a") + F.col("frac") * (F.col("b") - F.col("a")))
    # Groups with no non-null value still get their rows, with NULL values.
    grid = df.sparkSession.createDataFrame([(i, float(q)) for i, q in enumerate(qs)], "qi int, q double")
    grid = df.select(*groups).distinct().crossJoin(grid) if groups else grid
    return grid.join(found.select(*groups, "qi", exact.alias("value")), [*groups, "qi"], "left").select(*groups, "qi", "q", "value")


def quantiles_wide(df: DataFrame, value: str, qs: Sequence[float], names: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """``exact_quantiles`` pivoted to one row per group with a column per name."""
    long = exact_quantiles(df, value, qs, groups)
    aggs = [F.max(F.when(F.col("qi") == i, F.col("value"))).alias(n) for i, n in enumerate(names)]
    if groups:
        return long.groupBy(*groups).agg(*aggs)
    return long.agg(*aggs)


def approx_quantiles(df: DataFrame, value: str, qs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles from a mergeable sketch: one row per ``q``.

    With ``accuracy`` A the rank error is at most ``n / A``; every value
    returned is one of the input values.
    """
    arr = df.where(F.col(value).isNotNull()).agg(
        F.percentile_approx(F.col(value).cast("double"), list(qs), accuracy).alias("vals")
    )
    return arr.select(F.posexplode("vals").alias("qi", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("qi") + 1).alias("q"), "value"
    )
