"""Links and groups of vectors whose cosine reaches a limit, found block by block.

1. Equal vectors become one node. Every node is turned by a random rotation
   and cut into blocks of few dimensions. Two unit vectors are similar if
   their squared distance is small enough. Then it is in at least one block
   within that block's proportional part of the budget.
2. Each block is range-joined: a vector belongs to the cell given by the signs
   of its first coordinates there, and to the cells that its budget reaches.
   Only the coordinates of one block travel. A cell emits who hangs together,
   not its pairs, and large cells are dealt out in parts.
3. The union of these candidates falls into groups. Within a group the full
   vectors decide, in double precision. A large group is cut into rings around
   its centre. Where two rings are so narrow that all their vectors are
   similar, or none, the triangle inequality settles them without a comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import table, written
from riskloom.llm.components import components, meetings
from riskloom.operators.joins import broadcast_if_small
from riskloom.operators.ordered import ranked

COSINE = 0.98
# Dimensions of a block, members that are compared in one go, and the vectors of a label for which two signs make a cell.
BLOCK, ROOM, FEW = 16, 2048, 8192
HUBS = 8
MOST_SIGNS = 8
# Allowance for rounding in distances, and for block coordinates kept in two bytes.
EXACT, ROUNDED = 1e-7, 5e-4


@lru_cache(maxsize=8)
def rotation(size: int) -> np.ndarray:
    """A seeded random rotation of ``size`` dimensions."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def unit(vectors: pd.Series) -> np.ndarray:
    """Rows of length one from vectors of equal size."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1)[:, None]
    return rows / np.sqrt((rows * rows).sum(axis=1))[:, None]


def blocks(size: int) -> list[np.ndarray]:
    return np.array_split(np.arange(size), -(-size // BLOCK))


def budget(limit: float, dims: int, size: int) -> float:
    """Squared distance allowed in a block of ``dims`` out of ``size`` dimensions, rounding included."""
    return (math.sqrt(limit * dims / size) + ROUNDED) ** 2


def together(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` places the smallest one that the pairs ``i, j`` lead to."""
    least, before = np.arange(n), None
    while before is None or (least != before).any():
        before = least.copy()
        np.minimum.at(least, i, before[j])
        np.minimum.at(least, j, before[i])
        least = least[least]
    return least


def _cells(nodes: DataFrame, limit: float, signs: int) -> DataFrame:
    """``label, size, cell, node, root, at`` for each block and each cell that a vector's budget reaches.

    Of two cells that reach each other the pair is compared in the smaller one.
    """

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby("size"):
                turned = unit(rows.vec) @ rotation(size)
                for b, dims in enumerate(blocks(size)):
                    part = turned[:, dims]
                    k = min(signs, len(dims))
                    flips = np.arange(1 << k)[:, None] >> np.arange(k) & 1
                    home = (part[:, :k] > 0) @ (1 << np.arange(k))
                    far = (part[:, :k] ** 2) @ flips.T
                    cell = home[:, None] ^ np.arange(1 << k)
                    row, flip = np.nonzero((far <= budget(limit, len(dims), size)) & (cell <= home[:, None]))
                    packed = np.array([p.tobytes() for p in part.astype(np.float16)], object)
                    own = rows.iloc[row]
                    yield pd.DataFrame({"label": own.label, "size": size, "cell": (b << k) + cell[row, flip], "node": own.node, "root": own.root, "at": packed[row]})

    return nodes.select("label", "size", "node", "root", "vec").mapInPandas(deal, "label string, size int, cell int, node long, root long, at binary")


def _candidates(nodes: DataFrame, limit: float, signs: int) -> DataFrame:
    """``a, b``: for each cell, enough pairs to join all that are within the budget of its block."""
    members = written(_cells(nodes, limit, signs), "vector_cells")
    key = ["label", "size", "cell"]
    wide = members.groupBy(*key).agg(F.count("*").alias("n")).where(F.col("n") > ROOM).drop("n")
    small = members.join(wide, key, "left_anti").withColumn("i", F.lit(0)).withColumn("j", F.lit(0)).withColumn("side", F.lit(None).cast("int"))
    large = members.join(wide, key).withColumn("bucket", F.struct(*key)).withColumnRenamed("node", "key")
    large = meetings(large.select("bucket", "key", "root", "at"), ROOM).select("bucket.*", F.col("key").alias("node"), "root", "at", "i", "j", "side")

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        at = np.frombuffer(b"".join(rows["at"]), np.float16).reshape(len(rows), -1).astype(np.float32)
        left, right = (np.flatnonzero(rows.side.isna() | (rows.side == side)) for side in (0, 1))
        x, y = at[left], at[right]
        far = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * x @ y.T
        i, j = np.nonzero(far <= budget(limit, at.shape[1], rows["size"].iloc[0]))
        least, node = together(left[i], right[j], len(rows)), rows.node.to_numpy()
        return pd.DataFrame({"a": node, "b": node[least]})[node != node[least]]

    columns = [*key, "i", "j", "side", "node", "at"]
    return small.select(columns).unionByName(large.select(columns)).groupBy(*key, "i", "j").applyInPandas(join, "a long, b long")


def _near_hub(nodes: DataFrame, limit: float) -> DataFrame:
    """``nodes`` with ``root``: a hub of its label that is similar, or the node itself. Most of a very large group finds one."""
    groups = ["label", "size"]
    hubs = nodes.groupBy(*groups).agg(F.array(*[F.min(F.struct(F.xxhash64("node", F.lit(i)), "node", "vec")) for i in range(HUBS)]).alias("hubs"))
    hubs = hubs.select(*groups, F.transform("hubs", lambda h: h["node"]).alias("hub"), F.transform("hubs", lambda h: h["vec"]).alias("ways"))

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby(groups):
                ways = unit(pd.Series(list(rows.ways.iloc[0])))
                near = 2 - 2 * unit(rows.vec) @ ways.T <= limit * (1 - EXACT)
                hub = np.asarray(rows.hub.iloc[0])
                root = np.where(near.any(axis=1), hub[near.argmax(axis=1)], rows.node)
                yield rows[["node", "label", "size", "vec", "weight"]].assign(root=root)

    return nodes.join(broadcast_if_small(hubs, 100_000), groups).mapInPandas(nearest, "node long, label string, size int, vec array<float>, weight long, root long")


def _compared(rows: DataFrame, cosine: float) -> DataFrame:
    """``node, links, least`` for each group ``root, i, j``: rows linked directly, and a node that links lead to."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        vectors, node, weight = unit(rows.vec), rows.node.to_numpy(), rows.weight.to_numpy()
        left, right = (np.flatnonzero(rows.side.isna() | (rows.side == side)) for side in (0, 1))
        alike = vectors[left] @ vectors[right].T >= cosine
        alike &= node[left][:, None] != node[right]
        links = np.zeros(len(rows), np.int64)
        links[left] = alike @ weight[right]
        if not rows.side.isna().any():
            links[right] = weight[left] @ alike
        i, j = np.nonzero(alike)
        return pd.DataFrame({"node": node, "links": links, "least": node[together(left[i], right[j], len(rows))]})

    return rows.select("root", "i", "j", "side", "node", "vec", "weight").groupBy("root", "i", "j").applyInPandas(compare, "node long, links long, least long")


def _in_rings(members: DataFrame, limit: float, cosine: float) -> DataFrame:
    """As ``_compared``, for groups of any size: ``root, node, vec, weight``."""
    centre = members.select("root", F.posexplode("vec").alias("i", "x")).groupBy("root", "i").agg(F.avg("x").alias("x"))
    centre = centre.groupBy("root").agg(F.transform(F.array_sort(F.collect_list(F.struct("i", "x"))), lambda p: p["x"]).alias("centre"))

    def distance(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby("root"):
                middle = np.asarray(rows.centre.iloc[0], np.float64)
                middle = middle / (np.linalg.norm(middle) or 1.0)
                yield rows.drop(columns="centre").assign(far=np.linalg.norm(unit(rows.vec) - middle, axis=1))

    members = members.join(broadcast_if_small(centre, 10_000), "root").mapInPandas(distance, "root long, node long, vec array<float>, weight long, far double")
    members = written(ranked(members, ["far", "node"], ["root"]).withColumn("ring", F.floor((F.col("rank") - 1) / ROOM)), "vector_rings")
    rings = members.groupBy("root", "ring").agg(F.min("far").alias("low"), F.max("far").alias("high"), F.sum("weight").alias("weight"), F.min("node").alias("one"))
    a, b = (rings.select("root", *[F.col(c).alias(f"{c}_{s}") for c in ("ring", "low", "high", "weight", "one")]) for s in "ab")
    reach = math.sqrt(limit)
    gap = F.greatest("low_a", "low_b") - F.least("high_a", "high_b")
    pairs = a.join(b, "root").where(gap <= reach + EXACT).withColumn("alike", F.col("high_a") + F.col("high_b") <= reach - EXACT)
    pairs = written(pairs, "vector_ring_pairs")
    # Rings that are all alike are so with the innermost one, too.
    sure = pairs.where("alike").groupBy("root", F.col("ring_a").alias("ring")).agg(F.sum("weight_b").alias("links"), F.max(F.expr("ring_a = ring_b")).alias("own"), F.min_by("one_b", "ring_b").alias("least"))
    sure = members.join(sure, ["root", "ring"]).select("node", (F.col("links") - F.when(F.col("own"), F.col("weight")).otherwise(0)).alias("links"), "least")
    rest = pairs.where("NOT alike AND ring_a <= ring_b").select("root", F.col("ring_a").alias("i"), F.col("ring_b").alias("j"))
    alone = rest.where("i = j").select("*", F.col("i").alias("ring"), F.lit(None).cast("int").alias("side"))
    sides = [rest.where("i < j").select("*", F.col(c).alias("ring"), F.lit(side).alias("side")) for side, c in enumerate("ij")]
    met = members.join(alone.unionByName(sides[0]).unionByName(sides[1]), ["root", "ring"])
    return sure.unionByName(_compared(met, cosine))


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (``vec_id, embedding, label``).

    Rows are compared if their ``label`` is equal and not missing and their
    vectors have the same size. ``n_links`` counts the other rows whose cosine
    is at least ``cosine``; ``component_id`` is the smallest ``vec_id`` that
    links lead to, the row's own included, and ``kept`` marks that row. A
    vector that is missing, empty, all zero or holds a missing or infinite
    number links with nothing. Rows that repeat a ``vec_id`` count one by one; one
    without ``vec_id`` is never kept. Other columns are not read.
    """
    spark, limit = vectors.sparkSession, 2 - 2 * cosine
    fit = F.exists("embedding", lambda x: x != 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", F.when(F.col("label").isNotNull() & fit, F.col("embedding")).cast("array<float>").alias("vec"), F.col("label").cast("string").alias("label"))
    rows = rows.withColumn("h", F.when(F.col("vec").isNotNull(), F.struct(F.xxhash64("label", "vec").alias("a"), F.xxhash64(F.lit(1), "vec", "label").alias("b"))))
    nodes = rows.where("h IS NOT NULL").groupBy("h").agg(F.count("*").alias("weight"), F.min("vec_id").alias("first"), F.any_value("label").alias("label"), F.any_value("vec").alias("vec"))
    nodes = written(nodes.select(F.monotonically_increasing_id().alias("node"), "h", "weight", "first", "label", F.size("vec").alias("size"), "vec"), "distinct_vectors")

    most = nodes.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 0
    signs = min(MOST_SIGNS, 2 + max(0, math.ceil(math.log2(max(most, 1) / FEW))))
    dealt = written(_near_hub(nodes, limit), "dealt_vectors")
    pairs = _candidates(dealt, limit, signs).unionByName(dealt.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    groups = written(components(pairs).join(nodes.select("node", "vec", "weight"), "node").select("root", "node", "vec", "weight"), "vector_groups")

    large = groups.groupBy("root").agg(F.count("*").alias("n")).where(F.col("n") > ROOM).select("root")
    small = groups.join(large, "root", "left_anti").select("*", F.lit(0).alias("i"), F.lit(0).alias("j"), F.lit(None).cast("int").alias("side"))
    found = _compared(small, cosine)
    if not large.isEmpty():
        found = found.unionByName(_in_rings(groups.join(large, "root"), limit, cosine))
    found = written(found, "vector_links")

    roots = components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.select("node", "h", "weight", "first").join(counts, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.groupBy("root").agg(F.min("first").alias("component"))
    named = named.join(least, "root").select("h", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"), "component")
    out = rows.select("vec_id", "h").join(broadcast_if_small(named), "h", "left")
    component = F.when(F.col("h").isNull(), F.col("vec_id")).otherwise(F.col("component"))
    return out.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with the number of its near duplicates and their group."""
    return near_vectors(table(spark, data_dir, "embeddings"))
