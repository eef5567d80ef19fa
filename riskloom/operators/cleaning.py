"""Cleaning operators: fills, label codes, caps, samples and filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import normalized_label
from riskloom.operators.quantiles import exact_quantiles
from riskloom.session import checkpoint_dir


def normalize_categories(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*[normalized_label(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def fill_unknown(df: DataFrame, cols: Sequence[str], value: str = "Unknown") -> DataFrame:
    return df.fillna(value, subset=list(cols))


def modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: the most frequent non-null value of each column; ties go to the smallest.

    Each column is counted per value (combined before the shuffle) and the
    winner picked by a second aggregation.
    """
    out = None
    for c in cols:
        counts = df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        best = counts.agg(F.min_by("v", F.struct(-F.col("n"), F.col("v"))).alias(c))
        out = best if out is None else out.crossJoin(best)  # single-row sides
    return out


def fill_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    m = modes(df, cols).select(*[F.col(c).alias(f"_mode_{c}") for c in cols])
    j = df.crossJoin(m)  # one-row side
    return j.select(*[F.coalesce(F.col(c), F.col(f"_mode_{c}")).alias(c) if c in cols else F.col(c) for c in df.columns])


def fill_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NULLs become the column's interpolated median."""
    out = df
    for c in cols:
        med = exact_quantiles(df, c, [0.5]).select(F.col("value").alias(f"_med_{c}"))
        out = out.crossJoin(med).withColumn(c, F.coalesce(F.col(c), F.col(f"_med_{c}"))).drop(f"_med_{c}")
    return out


def value_codes(df: DataFrame, col: str) -> DataFrame:
    """Zero-based rank of each distinct value in binary string order: (value, code).

    The distinct values are range-partitioned and sorted, so partition i
    holds smaller values than partition i + 1; a value's code is its place
    inside its partition plus the sizes of the partitions before it. Nothing
    is collected to the driver, however many distinct values there are.
    The sorted table is checkpointed so positions and partition sizes come
    from the same data.
    """
    checkpoint_dir(df.sparkSession)
    values = df.select(F.col(col).alias("value")).distinct()
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    ordered = values.repartitionByRange(parts, "value").sortWithinPartitions("value")
    ordered = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    ordered = ordered.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the distinct values: a handful of rows.
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return ordered.join(F.broadcast(offsets), "_pid").select("value", (F.col("_off") + F.col("_pos")).cast("int").alias("code"))


def encode_labels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each label column by its value code."""
    out = df
    for c in cols:
        codes = value_codes(df, c).withColumnRenamed("value", f"_v_{c}").withColumnRenamed("code", f"_code_{c}")
        out = out.join(codes, out[c] == codes[f"_v_{c}"], "left").withColumn(c, F.col(f"_code_{c}")).drop(
            f"_v_{c}", f"_code_{c}"
        )
    return out


def standard_scale(df: DataFrame, col: str, out: str) -> DataFrame:
    """Centre and divide by the population deviation; 0 when the deviation is 0."""
    stats = df.agg(F.avg(col).alias("_mu"), F.stddev_pop(col).alias("_sd"))
    j = df.crossJoin(stats)  # one-row side
    scaled = F.when(F.col("_sd") == 0, F.lit(0.0)).otherwise((F.col(col) - F.col("_mu")) / F.col("_sd"))
    return j.withColumn(out, scaled).drop("_mu", "_sd")


def iqr_cap(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    q = exact_quantiles(df, col, [0.25, 0.75]).agg(
        F.max(F.when(F.col("qi") == 0, F.col("value"))).alias("_q1"),
        F.max(F.when(F.col("qi") == 1, F.col("value"))).alias("_q3"),
    )
    lo = F.col("_q1") - k * (F.col("_q3") - F.col("_q1"))
    hi = F.col("_q3") + k * (F.col("_q3") - F.col("_q1"))
    j = df.crossJoin(q)  # one-row side
    capped = F.when(F.col(col).isNull(), F.lit(None)).otherwise(F.least(F.greatest(F.col(col), lo), hi))
    return j.select(
        *df.columns,
        capped.alias(f"{col}_capped"),
        F.when((F.col(col) < lo) | (F.col(col) > hi), 1).otherwise(0).alias("was_capped"),
    )


def sample_n(df: DataFrame, n: int, seed: int, key: str = "transaction_id") -> DataFrame:
    """Exactly ``min(n, rows)`` rows chosen by a seeded hash of the key.

    Independent of file order and partitioning; planned as a top-n that
    keeps at most ``n`` rows per partition.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")


def filter_rows(df: DataFrame, label: int | None = None, customer: int | None = None, until: str | None = None) -> DataFrame:
    cond: Column = F.lit(True)
    if label is not None:
        cond = cond & (F.col("is_fraud") == label)
    if customer is not None:
        cond = cond & (F.col("customer_id") == customer)
    if until is not None:
        cond = cond & (F.col("timestamp") < F.to_timestamp(F.lit(until)))
    return df.where(cond)


def select_features(df: DataFrame, cols: Sequence[str], label: str = "is_fraud") -> tuple[DataFrame, list[str]]:
    """Keep the listed feature columns and the label; returns the frame and the names that were missing."""
    present = set(df.columns)
    missing = [c for c in list(cols) + [label] if c not in present]
    keep = [c for c in list(cols) + [label] if c in present]
    return df.select(*keep), missing
