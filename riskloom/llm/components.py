"""Connected components of a graph given as edges, and comparisons within groups that are connected in part."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import written


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of an edge, the root being the smallest node of its component.

    ``edges`` has columns ``a`` and ``b`` of one orderable type. Two steps
    alternate until nothing changes: every larger neighbour of a node moves to
    the node's smallest neighbour, then every smaller one does. Only minima
    are gathered, so a node with many neighbours costs no more than its edges.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "component_edges")
    before = None
    while before != (now := _fingerprint(edges)):
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
        edges = written(small.where("a != b").distinct(), "component_edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def meetings(members: DataFrame, block: int) -> DataFrame:
    """``members`` with ``i, j, side``: in each part ``i, j`` of a bucket, side 0 is to be compared with side 1.

    ``members`` names the connected part (``root``) of each ``key`` in a
    ``bucket``. A bucket's largest part is dealt out in blocks of about
    ``block`` members; all its other members meet every block, in blocks of
    their own. Work grows with the members that are still apart, not with the
    square of a large connected group.
    """
    sizes = members.groupBy("bucket", "root").count().groupBy("bucket").agg(
        F.max(F.struct("count", "root")).alias("top"), F.sum("count").alias("n"), F.count("*").alias("parts")
    ).where("parts > 1")
    blocks = lambda n: F.ceil(n / block).cast("int")
    deep = blocks(F.col("n") - F.col("top.count"))
    sizes = sizes.select("bucket", F.col("top.root").alias("main"), F.greatest(blocks(F.col("top.count")), deep).alias("wide"), deep.alias("deep"))
    here = F.xxhash64("key", "bucket")
    spread = lambda n: F.pmod(here, n).cast("int")
    cell = lambda i, j, side: F.struct(i.alias("i"), j.alias("j"), F.lit(side).alias("side"))
    rows = F.transform(F.sequence(F.lit(0), F.col("wide") - 1), lambda j: cell(spread(F.col("deep")), j, 0))
    columns = lambda width: F.transform(F.sequence(F.lit(0), F.col("deep") - 1), lambda i: cell(i, spread(F.col(width)), 1))
    cells = F.when(F.col("root") == F.col("main"), columns("wide")).otherwise(F.concat(rows, columns("deep")))
    return members.join(sizes, "bucket").select(*members.columns, F.explode(cells).alias("c")).select(*members.columns, "c.*")
