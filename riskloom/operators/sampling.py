"""Splits, class weights and oversampling.

Row choice uses a seeded 64-bit hash of the transaction id, so the same
input and seed give the same rows whatever the file order or partitioning.
The rows of a quota are those below a limit of the hash. Counts of coarse
ranges of hashes show which range holds the limit, and only that range is
put in order. Where each row needs its rank, ranks come from ``ordered_cumsum``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.ordered import ordered_cumsum

# Leading bits of a hash that name its range, so counts of ranges stay few.
RANGE_BITS = 12


def hash_rank(df: DataFrame, seed: int, label: str = "is_fraud", key: str = "transaction_id") -> DataFrame:
    """Adds ``_rank`` (1-based rank of the seeded hash within the label) and ``_n`` (rows of the label)."""
    h = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    cum = ordered_cumsum(h, "_h", {"c": F.lit(1).cast("long")}, [label]).select(label, "_h", F.col("cum_c").alias("_rank"))
    n = h.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    return h.join(cum, [label, "_h"]).join(n, label)


def within_quotas(df: DataFrame, quotas: Callable[[int], Sequence[int]], seed: int, label: str = "is_fraud", key: str = "transaction_id") -> list[Column]:
    """For each quota, whether a row is among that many first rows of its class by seeded hash.

    ``quotas`` gives the quotas of a class from its number of rows. Rows with
    equal keys are inside together or not at all.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    rows = df.where(F.col(label).isNotNull()).select(F.col(label).alias("label"), h.alias("h"), F.shiftright(h, 64 - RANGE_BITS).alias("range"))
    counts: dict = {}
    for r in rows.groupBy("label", "range").count().orderBy("range").collect():  # at most 2 ** RANGE_BITS rows for each class
        counts.setdefault(r["label"], []).append((r["range"], r["count"]))
    crossed, whole = [], []
    for value, parts in counts.items():
        upto = list(accumulate(n for _, n in parts))
        for q, quota in enumerate(quotas(upto[-1])):
            at = next((i for i, n in enumerate(upto) if n > quota), None)
            if at is None:
                whole.append((value, q))
            else:
                crossed.append((value, parts[at][0], q, quota - (upto[at] - parts[at][1])))
    inside = [F.lit(False)] * len(quotas(0))
    for value, q in whole:
        inside[q] |= F.col(label) == F.lit(value)
    if crossed:
        kind = df.schema[label].dataType.simpleString()
        wanted = df.sparkSession.createDataFrame(crossed, f"label {kind}, range long, q int, left long")
        near = rows.join(F.broadcast(wanted), ["label", "range"]).groupBy("label", "q", "left", "h").count()
        upto = F.sum("count").over(Window.partitionBy("label", "q").orderBy("h"))
        limits = near.withColumn("upto", upto).where(F.col("upto") > F.col("left")).groupBy("label", "q").agg(F.min("h").alias("limit"))
        for r in limits.collect():  # one row per class and quota
            inside[r["q"]] |= (F.col(label) == F.lit(r["label"])) & (h < F.lit(r["limit"]))
    return inside


def _classed(df: DataFrame, label: str) -> DataFrame:
    """The rows with a class, which is their first column."""
    return df.where(F.col(label).isNotNull()).select(label, *[c for c in df.columns if c != label])


def bounded_rows(df: DataFrame, rows: int, seed: int = 42, label: str = "is_fraud") -> DataFrame:
    """About ``rows`` rows, drawn by seeded hash within each class in proportion to its size; all rows if there are no more."""
    total = df.count()
    if total <= rows:
        return df
    (chosen,) = within_quotas(df, lambda n: [math.ceil(n * (rows / total))], seed, label)
    return _classed(df, label).where(chosen)


def stratified_split(df: DataFrame, test: float = 0.2, seed: int = 42, label: str = "is_fraud") -> DataFrame:
    """Adds ``split``: exactly ``floor(test * n + 0.5)`` rows of each class are 'test'."""
    (tested,) = within_quotas(df, lambda n: [math.floor(test * n + 0.5)], seed, label)
    return _classed(df, label).withColumn("split", F.when(tested, "test").otherwise("train"))


def three_way_split(df: DataFrame, validation: float = 0.15, test: float = 0.15, seed: int = 42, label: str = "is_fraud") -> DataFrame:
    """Adds ``split``: each class is dealt into 'test', 'validation' and 'train' by its shares."""

    def quotas(n: int) -> list[int]:
        tested = math.floor(test * n + 0.5)
        return [tested, tested + math.floor(validation * n + 0.5)]

    tested, validated = within_quotas(df, quotas, seed, label)
    return _classed(df, label).withColumn("split", F.when(tested, "test").when(validated, "validation").otherwise("train"))


def class_weights(train: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Balanced weights ``n / (2 * n_c)``; boosters weight positives ``n / (2 * positives)`` and negatives 1."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("_n"))
    j = counts.crossJoin(total)  # one-row side
    w = F.col("_n") / (2.0 * F.col("rows"))
    return j.select(
        F.col(label).alias(label),
        "rows",
        w.alias("weight"),
        F.when(F.col(label) == 1, w).otherwise(F.lit(1.0)).alias("booster_weight"),
    )


def with_weights(train: DataFrame, weights: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Attach ``weight`` and ``booster_weight`` (two-row table, broadcast)."""
    return train.join(F.broadcast(weights.select(label, "weight", "booster_weight")), label)


def oversample_minority(df: DataFrame, target: float = 0.3, seed: int = 42, label: str = "is_fraud") -> DataFrame:
    """Repeat fraud rows until they make up ``target`` of the rows; adds ``copy`` from 1.

    With N0 legitimate and N1 fraud rows the frauds get F = max(N1,
    ceil(target * N0 / (1 - target))) copies in all: each row floor(F / N1)
    times, and the first F mod N1 rows by seeded hash one more time.
    """
    counts = df.groupBy().agg(
        F.count_if(F.col(label) == 0).alias("_n0"), F.count_if(F.col(label) == 1).alias("_n1")
    )
    frauds = hash_rank(df.where(F.col(label) == 1), seed, label).crossJoin(counts)  # one-row side
    total = F.greatest(F.col("_n1"), F.ceil(F.lit(target) * F.col("_n0") / F.lit(1.0 - target)))
    copies = F.floor(total / F.col("_n1")) + F.when(F.col("_rank") <= total % F.col("_n1"), 1).otherwise(0)
    fr = frauds.withColumn("copy", F.explode(F.sequence(F.lit(1), copies.cast("int")))).drop("_h", "_rank", "_n", "_n0", "_n1")
    legit = df.where(F.col(label) == 0).withColumn("copy", F.lit(1))
    return legit.unionByName(fr)


def oversample_target_check(n0: int, n1: int, target: float) -> int:
    """Total fraud copies the oversampler produces for the given counts."""
    return max(n1, math.ceil(target * n0 / (1 - target)))
