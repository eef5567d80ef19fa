"""Profiling reports: counts, rates, distributions and rankings.

Every report is one aggregation (partial aggregation before the shuffle)
or two stacked aggregations; rankings end with their key as a tie-break
so results never depend on file order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import DAY_NAMES, hour_of_day, label_key, safe_div, weekday
from riskloom.operators.quantiles import exact_quantiles

def rate_aggs() -> list[Column]:
    return [F.count(F.lit(1)).alias("txns"), F.count_if(F.col("is_fraud") == 1).alias("frauds")]


def rate_report(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Transactions, frauds and fraud rate per key."""
    return df.groupBy(*keys).agg(*rate_aggs()).withColumn("fraud_rate", safe_div(F.col("frauds"), F.col("txns")))


def null_counts(raw: DataFrame) -> DataFrame:
    """Rows and NULLs per column in one pass, unpivoted to one row per column."""
    aggs = [F.count(F.lit(1)).alias("__total")] + [F.count_if(F.col(c).isNull()).alias(c) for c in raw.columns]
    wide = raw.agg(*aggs)
    return wide.unpivot("__total", raw.columns, "column_name", "null_count").select(
        "column_name", F.col("__total").alias("total_rows"), F.col("null_count").cast("long")
    )


def distinct_counts(raw: DataFrame, cols: Sequence[str], approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct non-null values per column (exact, or HyperLogLog++ with relative error ``rsd``)."""
    if approx:
        aggs = [F.approx_count_distinct(c, rsd).alias(c) for c in cols]
        name = "approx_distinct"
    else:
        aggs = [F.count_distinct(c).alias(c) for c in cols]
        name = "distinct_count"
    wide = raw.agg(*aggs)
    return wide.unpivot([], list(cols), "column_name", name).select(
        "column_name", F.col(name).cast("long").alias(name)
    )


def describe(df: DataFrame, cols: Sequence[str], name_col: str = "column_name") -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("double").alias("x")) for c in cols])
        ).alias("p")
    ).select(F.col("p.k").alias(name_col), F.col("p.x").alias("x"))
    stats = long.groupBy(name_col).agg(
        F.count("x").alias("count"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("stddev"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )
    qs = exact_quantiles(long, "x", [0.25, 0.5, 0.75], [name_col])
    qw = qs.groupBy(name_col).agg(
        *[F.max(F.when(F.col("qi") == i, F.col("value"))).alias(n) for i, n in enumerate(["q25", "q50", "q75"])]
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], f"{name_col} string")
    return (
        names.join(stats, name_col, "left")
        .join(qw, name_col, "left")
        .select(name_col, F.coalesce("count", F.lit(0)).alias("count"), "mean", "stddev", "min", "q25", "q50", "q75", "max")
    )


def label_distribution(df: DataFrame) -> DataFrame:
    counts = df.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy()
    # The window spans at most two rows (one per label).
    total = F.sum("rows").over(w)
    fraud = F.sum(F.when(F.col("is_fraud") == 1, F.col("rows")).otherwise(0)).over(w)
    return counts.select(
        "is_fraud",
        "rows",
        (F.col("rows") / total).alias("share"),
        F.coalesce(fraud / total, F.lit(0.0)).alias("fraud_ratio"),
    )


def amount_stats_by_label(df: DataFrame) -> DataFrame:
    base = df.groupBy("is_fraud").agg(
        F.count("amount").alias("count"),
        F.avg("amount").alias("mean"),
        F.stddev_samp("amount").alias("stddev"),
        F.max("amount").alias("max"),
    )
    med = exact_quantiles(df, "amount", [0.5], ["is_fraud"]).select("is_fraud", F.col("value").alias("median"))
    return base.join(med, "is_fraud", "left").select("is_fraud", "count", "mean", "median", "stddev", "max")


def fraud_by_weekday(df: DataFrame) -> DataFrame:
    """Seven rows, Monday first; NULL measures for a day without transactions."""
    spine = df.sparkSession.createDataFrame(list(enumerate(DAY_NAMES)), "weekday int, day_name string")
    agg = rate_report(df.withColumn("weekday", weekday("timestamp")), "weekday")
    return spine.join(agg, "weekday", "left").select("weekday", "day_name", "txns", "frauds", "fraud_rate")


def customer_summary(df: DataFrame) -> DataFrame:
    return df.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("txns"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
        F.avg("amount").alias("mean_amount"),
        F.count_if(F.col("is_fraud") == 1).alias("frauds"),
        F.count_distinct("device_id").alias("devices"),
        F.count_distinct(F.to_date("timestamp")).alias("active_days"),
    ).withColumn("fraud_rate", F.col("frauds") / F.col("txns"))


def customer_amount_stats(df: DataFrame) -> DataFrame:
    return df.groupBy("customer_id").agg(
        F.avg("amount").alias("amount_mean"),
        F.stddev_samp("amount").alias("amount_std"),
        F.max("amount").alias("amount_max"),
        F.min("amount").alias("amount_min"),
        F.count_if(F.col("is_fraud") == 1).alias("frauds"),
        F.count(F.lit(1)).alias("txns"),
    )


def customer_profile(df: DataFrame) -> DataFrame:
    """Per-customer amount profile with distinct devices and places."""
    return df.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_txns"),
        F.avg("amount").alias("avg_amount"),
        F.when(F.count("amount") == 1, F.lit(0.0)).otherwise(F.stddev_samp("amount")).alias("std_amount"),
        F.count_distinct("device_id").alias("unique_devices"),
        F.count_distinct(label_key("location")).alias("unique_locations"),
    )


def customer_distribution(df: DataFrame) -> DataFrame:
    per = customer_summary(df).select(
        F.col("txns").cast("double"), F.col("total_amount"), F.col("frauds").cast("double"), F.col("devices").cast("double")
    )
    return describe(per, ["txns", "total_amount", "frauds", "devices"], name_col="measure")


def describe_one(values: DataFrame, col: str) -> DataFrame:
    """One-row description of a single column."""
    d = describe(values, [col])
    return d.drop("column_name")


def single_use_devices(df: DataFrame) -> DataFrame:
    pairs = df.where(F.col("device_id").isNotNull()).groupBy("customer_id", "device_id").agg(F.count(F.lit(1)).alias("c"))
    per = pairs.where(F.col("c") == 1).groupBy("customer_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    return describe_one(per, "n").withColumnRenamed("count", "customers")


def correlation(a: str, b: str) -> Column:
    """Pearson correlation over the rows where both are non-null; NULL if one of them is constant there."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation per ordered pair over rows where both are non-null."""
    cols = list(cols)
    aggs = []
    for i, a in enumerate(cols):
        aggs.append(F.stddev_samp(F.when(F.col(a).isNotNull(), F.col(a))).alias(f"sd_{a}"))
        for b in cols[i + 1 :]:
            aggs.append(correlation(a, b).alias(f"c_{a}__{b}"))
    wide = df.select(*[F.col(c).cast("double") for c in cols]).agg(*aggs)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i == j:
                v = F.when(F.col(f"sd_{a}") > 0, F.lit(1.0))
            else:
                x, y = (a, b) if i < j else (b, a)
                c = F.col(f"c_{x}__{y}")
                v = F.when(~F.isnan(c), c)
            entries.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), v.alias("corr")))
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """Rank rows by ``order`` and keep the first ``k``; Spark plans a top-k, not a full sort."""
    ranked = df.orderBy(*order).limit(k)
    return ranked.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_values(df: DataFrame, col: str, k: int) -> DataFrame:
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, k, [F.col("count").desc(), F.col("value").asc()]).select(
        F.lit(col).alias("column_name"), "rank", "value", "count"
    )


def histogram(values: DataFrame, col: str, bins: int, series: str, label: Column | None = None) -> DataFrame:
    """Equal-width counts over the column's own range; last bin closed; empty bins kept."""
    v = values.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    rng = v.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    with_range = v.crossJoin(rng)  # one-row side
    b = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("x") - F.col("lo")) / width), F.lit(bins - 1))
    ).cast("int")
    counts = with_range.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spine = rng.where(F.col("lo").isNotNull()).select(
        "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    )
    lower = F.col("lo") + F.col("bin") * width
    return spine.join(counts, "bin", "left").select(
        F.lit(series).alias("series"),
        (label if label is not None else F.lit(None)).cast("int").alias("label"),
        "bin",
        lower.alias("lower"),
        (lower + width).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def box_stats(trimmed: DataFrame) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts of amount per label."""
    q = exact_quantiles(trimmed, "amount", [0.25, 0.5, 0.75], ["is_fraud"]).groupBy("is_fraud").agg(
        *[F.max(F.when(F.col("qi") == i, F.col("value"))).alias(n) for i, n in enumerate(["q1", "median", "q3"])]
    )
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    rows = trimmed.join(q, "is_fraud")  # one row per label on the small side
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    wh = rows.groupBy("is_fraud").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(F.when(F.col("amount") >= lo_fence, F.col("amount"))).alias("lower_whisker"),
        F.max(F.when(F.col("amount") <= hi_fence, F.col("amount"))).alias("upper_whisker"),
    )
    full = rows.join(wh, "is_fraud")
    out = full.groupBy("is_fraud").agg(
        F.first("rows").alias("rows"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.first("iqr").alias("iqr"),
        F.first("lower_whisker").alias("lower_whisker"),
        F.first("upper_whisker").alias("upper_whisker"),
        F.count_if((F.col("amount") < F.col("lower_whisker")) | (F.col("amount") > F.col("upper_whisker"))).alias("outliers"),
    )
    return out


# Beyond this many bandwidths the Gaussian kernel underflows to exactly 0.0 in doubles.
KERNEL_REACH = 38.7


def ratio_density(ratios: DataFrame, grid_step: float = 0.25, grid_max: float = 50.0) -> DataFrame:
    """Gaussian kernel density per label on a fixed grid, Scott's bandwidth ``s * n^(-1/5)``.

    Each ratio is paired only with the grid points within ``KERNEL_REACH``
    bandwidths of it (farther terms are exactly zero), so the work per row
    shrinks as the bandwidth does; sums are combined per partition before
    the shuffle, which carries at most (labels x grid) rows.
    """
    points = int(round(grid_max / grid_step)) + 1
    spark = ratios.sparkSession
    grid = spark.range(points).select((F.col("id") * grid_step).alias("x"))
    bw = ratios.groupBy("is_fraud").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("ratio").alias("s")
    ).withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    j = ratios.join(F.broadcast(bw.select("is_fraud", "n", "h")), "is_fraud").where(F.col("h") > 0)  # one row per label
    reach = F.lit(KERNEL_REACH) * F.col("h")
    first = F.greatest(F.ceil((F.col("ratio") - reach) / grid_step), F.lit(0))
    last = F.least(F.floor((F.col("ratio") + reach) / grid_step), F.lit(points - 1))
    near = j.where(first <= last).withColumn("_i", F.explode(F.sequence(first.cast("long"), last.cast("long"))))
    near = near.withColumn("x", F.col("_i") * grid_step)
    kernel = F.exp(-F.pow(F.col("x") - F.col("ratio"), 2) / (2 * F.pow(F.col("h"), 2)))
    dens = near.groupBy("is_fraud", "x").agg(F.sum(kernel).alias("k"), F.first("n").alias("n"), F.first("h").alias("h"))
    dens = dens.select("is_fraud", "x", (F.col("k") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))).alias("density"))
    spine = bw.select("is_fraud", "h").crossJoin(grid)  # labels x grid points
    out = spine.join(dens, ["is_fraud", "x"], "left")
    return out.select(
        "is_fraud", "x", F.when(F.col("h") > 0, F.coalesce("density", F.lit(0.0))).alias("density")
    )


def customer_habits(df: DataFrame) -> DataFrame:
    """Usual device, channel, place and hour, top categories and frequency per customer.

    Modes are two-level aggregations (customer and value, then customer), so
    a customer with many rows is combined before the shuffle.
    """

    def usual(col: Column, name: str) -> DataFrame:
        pairs = df.select("customer_id", col.alias("v")).where(F.col("v").isNotNull())
        counts = pairs.groupBy("customer_id", "v").agg(F.count(F.lit(1)).alias("c"))
        return counts.groupBy("customer_id").agg(F.min_by("v", F.struct(-F.col("c"), F.col("v"))).alias(name))

    base = df.groupBy("customer_id").agg(
        F.percentile(hour_of_day("timestamp"), 0.5).alias("median_hour"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct(F.to_date("timestamp")).alias("_days"),
        F.min(F.to_date("timestamp")).alias("_first"),
        F.max(F.to_date("timestamp")).alias("_last"),
    )
    cat = df.select("customer_id", label_key("merchant_category").alias("cat")).where(F.col("cat").isNotNull())
    cat_counts = cat.groupBy("customer_id", "cat").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("customer_id").orderBy(F.col("c").desc(), F.col("cat").asc())
    top3 = (
        cat_counts.withColumn("r", F.row_number().over(w))
        .where(F.col("r") <= 3)
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_list(F.struct("r", "cat"))).alias("t"))
        .select("customer_id", F.transform("t", lambda s: s["cat"]).alias("top_categories"))
    )
    out = (
        base.join(usual(F.col("device_id"), "usual_device"), "customer_id", "left")
        .join(usual(F.col("channel"), "usual_channel"), "customer_id", "left")
        .join(usual(label_key("location"), "usual_location"), "customer_id", "left")
        .join(top3, "customer_id", "left")
    )
    return out.select(
        "customer_id",
        "usual_device",
        "usual_channel",
        "usual_location",
        "median_hour",
        F.coalesce("top_categories", F.array().cast("array<string>")).alias("top_categories"),
        (F.col("_rows") / F.col("_days")).alias("txns_per_active_day"),
        (F.col("_rows") * 7.0 / (F.datediff("_last", "_first") + 1)).alias("txns_per_week"),
    )
