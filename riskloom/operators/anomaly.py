"""Isolation forest (Liu, Ting and Zhou, 2008) on Spark.

Growing: a Bernoulli sample of about ``2 * trees * sample`` rows is drawn,
each sampled row is offered to enough consecutive trees (starting at a
seeded hash) that every tree sees about ``2 * sample`` candidates, and each
tree keeps the ``sample`` candidates with the smallest second hash. Trees are grown in
``applyInPandas`` (one small group per tree). The forest is at most
``trees * (2 * sample - 1)`` nodes, collected once and shipped to the tasks
that score every row in ``mapInPandas`` with vectorised NumPy traversal.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EULER = 0.5772156649015329

NODE_SCHEMA = "tree int, node int, feature int, split double, left int, right int, size int"


def c_factor(n: float) -> float:
    """Average path length of an unsuccessful search in a binary search tree of n points."""
    if n > 2:
        return 2.0 * (math.log(n - 1) + EULER) - 2.0 * (n - 1) / n
    if n == 2:
        return 1.0
    return 0.0


def _grow(pdf: pd.DataFrame, features: list[str], depth_limit: int, seed: int) -> pd.DataFrame:
    tree = int(pdf["_tree"].iloc[0])
    rng = np.random.default_rng([seed, tree])
    x = pdf[features].to_numpy(dtype=float)
    nodes: list[tuple] = []

    def build(idx: np.ndarray, depth: int) -> int:
        me = len(nodes)
        nodes.append(None)
        if depth >= depth_limit or len(idx) <= 1:
            nodes[me] = (tree, me, -1, 0.0, -1, -1, len(idx))
            return me
        q = int(rng.integers(len(features)))
        col = x[idx, q]
        finite = col[np.isfinite(col)]
        lo, hi = (float(finite.min()), float(finite.max())) if len(finite) else (0.0, 0.0)
        if lo == hi and len(finite) in (0, len(col)):
            nodes[me] = (tree, me, -1, 0.0, -1, -1, len(idx))
            return me
        p = float(rng.uniform(lo, hi)) if lo < hi else float(np.nextafter(hi, np.inf))
        # NaN is never below the split, here as in scoring.
        left = build(idx[col < p], depth + 1)
        right = build(idx[~(col < p)], depth + 1)
        nodes[me] = (tree, me, q, p, left, right, len(idx))
        return me

    build(np.arange(len(x)), 0)
    return pd.DataFrame(nodes, columns=["tree", "node", "feature", "split", "left", "right", "size"])


def fit_forest(rows: DataFrame, features: list[str], trees: int = 100, sample: int = 256, seed: int = 42) -> dict:
    """Grow the forest; returns NumPy arrays describing every node, indexed by tree."""
    n = rows.count()
    fraction = min(1.0, 2.0 * trees * sample / max(n, 1))
    picked = rows.sample(withReplacement=False, fraction=fraction, seed=seed).select(
        "transaction_id", *[F.col(f).cast("double").alias(f) for f in features]
    )
    m = picked.count()
    # Each picked row serves `copies` consecutive trees, so every tree sees about 2 * sample candidates.
    copies = max(1, min(trees, math.ceil(2.0 * trees * sample / max(m, 1))))
    first = F.pmod(F.xxhash64(F.lit(seed), F.col("transaction_id")), F.lit(trees))
    picked = picked.withColumn("_j", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    picked = picked.withColumn("_tree", F.pmod(first + F.col("_j"), F.lit(trees)).cast("int")).drop("_j")
    picked = picked.withColumn("_h", F.xxhash64(F.lit(seed + 1), F.col("_tree"), F.col("transaction_id")))
    w = Window.partitionBy("_tree").orderBy("_h", "transaction_id")
    picked = picked.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= sample).drop("_r", "_h")
    depth_limit = int(math.ceil(math.log2(sample)))
    grown = picked.groupBy("_tree").applyInPandas(
        lambda pdf: _grow(pdf, features, depth_limit, seed), schema=NODE_SCHEMA
    )
    nodes = grown.orderBy("tree", "node").toPandas()  # at most trees * (2 * sample - 1) rows
    width = int(nodes.groupby("tree")["node"].max().max()) + 1 if len(nodes) else 1
    ids = sorted(nodes["tree"].unique())
    shape = (len(ids), width)
    arrays = {k: np.full(shape, -1 if k != "split" else 0.0, dtype=float if k == "split" else np.int64) for k in ("feature", "split", "left", "right", "size")}
    for t_i, t in enumerate(ids):
        sub = nodes[nodes["tree"] == t]
        for k in arrays:
            arrays[k][t_i, sub["node"].to_numpy()] = sub[k].to_numpy()
    arrays["depth_limit"] = depth_limit
    return arrays


def path_lengths(x: np.ndarray, forest: dict) -> np.ndarray:
    """Mean path length of each row of ``x`` over the trees."""
    feature, split, left, right, size = (forest[k] for k in ("feature", "split", "left", "right", "size"))
    n_trees = feature.shape[0]
    rest = np.array([c_factor(n) for n in range(int(size.max(initial=0)) + 1)])
    total = np.zeros(len(x))
    rows = np.arange(len(x))
    for t in range(n_trees):
        node = np.zeros(len(x), dtype=np.int64)
        depth = np.zeros(len(x))
        for _ in range(forest["depth_limit"] + 1):
            f = feature[t, node]
            internal = f >= 0
            if not internal.any():
                break
            val = x[rows, np.where(internal, f, 0)]
            go_left = val < split[t, node]
            nxt = np.where(go_left, left[t, node], right[t, node])
            node = np.where(internal, nxt, node)
            depth = depth + internal
        total += depth + rest[size[t, node]]
    return total / n_trees


def score_forest(rows: DataFrame, forest: dict, features: list[str], sample: int) -> DataFrame:
    """``transaction_id, anomaly_score`` with score ``2^(-E(h) / c(sample))``."""
    cn = c_factor(sample)

    def apply(batches):
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            h = path_lengths(x, forest)
            yield pd.DataFrame({"transaction_id": pdf["transaction_id"], "anomaly_score": np.power(2.0, -h / cn)})

    return rows.select("transaction_id", *[F.col(f).cast("double").alias(f) for f in features]).mapInPandas(
        apply, "transaction_id long, anomaly_score double"
    )
