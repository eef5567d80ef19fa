"""Merkle manifest of a table: one digest for all rows, and a proof for each of them.

Every row is a leaf. Rows of one group, in a given order, form a tree whose
nodes have up to ``FAN`` children; the roots of all groups form one more tree.
A level is built by a self-join: each node computes the place of the first of
its siblings, which gathers their digests and then emits the parent. Going
back down, each run adds its siblings to the proof of its parent. The joins
are on places with at most ``FAN`` nodes each, so no group is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import table, written
from riskloom.operators.joins import broadcast_if_small
from riskloom.operators.ordered import ranked

FAN = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<before:string,after:string>>"


def digest(*values: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the values one after another."""
    return F.sha2(F.concat(*values).cast("binary"), 256)


def leaf(*fields: Column) -> Column:
    """Digest of a row: each field as its size in UTF-8 bytes, a colon and its value, or ``-`` if it is missing."""
    sized = [F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return digest(*sized)


def _runs(nodes: DataFrame) -> DataFrame:
    """``tree, place, run, n`` for each parent of ``nodes`` (``tree, place, digest, n``); ``run`` holds its children's digests in order."""
    slot = F.col("place") % FAN
    siblings = nodes.where(slot > 0).select("tree", (F.col("place") - slot).alias("place"), F.struct(slot.alias("slot"), "digest").alias("sibling"))
    found = nodes.where(slot == 0).join(siblings, ["tree", "place"], "left").groupBy("tree", "place", "digest", "n").agg(F.array_sort(F.collect_list("sibling")).alias("siblings"))
    run = F.concat(F.array("digest"), F.transform("siblings", lambda s: s["digest"]))
    return found.select("tree", (F.col("place") / FAN).cast("long").alias("place"), run.alias("run"), F.ceil(F.col("n") / FAN).alias("n"))


def _tree(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level, from the leaves up, and ``tree, digest, height`` of each root.

    ``leaves`` has ``tree, place`` (from 0, without gaps), ``digest`` and ``n``, the leaves of the tree.
    """
    levels, nodes = [], leaves
    roots = leaves.where("n = 1").select("tree", "digest", F.lit(0).alias("height"))
    most = leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        levels.append(written(_runs(nodes.where("n > 1")), "manifest_level"))
        nodes, most = levels[-1].select("tree", "place", digest(F.array_join("run", "")).alias("digest"), "n"), -(-most // FAN)
        roots = roots.unionByName(nodes.where("n = 1").select("tree", "digest", F.lit(len(levels)).alias("height")))
    return levels, roots


def _with_paths(leaves: DataFrame, levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``leaves`` (``tree, place``) with their ``path``; ``roots`` has ``tree, height`` and the ``path`` that goes on above each tree."""
    slot = F.col("place") % FAN
    side = lambda first, n: F.array_join(F.slice("run", first, n), "")
    own = F.struct(side(F.lit(1), slot.cast("int")).alias("before"), side(slot.cast("int") + 2, F.lit(FAN)).alias("after"))
    top = lambda height: roots.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("place"), "path")
    above = top(len(levels))
    for height in range(len(levels) - 1, -1, -1):
        runs = levels[height].select("tree", "place", "run").join(above, ["tree", "place"]).withColumnRenamed("place", "up")
        below = leaves if height == 0 else levels[height - 1].select("tree", "place")
        below = below.withColumn("up", F.floor(F.col("place") / FAN)).join(runs, ["tree", "up"])
        below = below.withColumn("path", F.concat(F.array(own), "path")).drop("up", "run")
        above = below if height == 0 else below.unionByName(top(height))
    alone = leaves.join(roots.where("height = 0").select("tree", "path"), "tree")
    return above.unionByName(alone) if levels else alone


def fold(start: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of its path."""
    return F.aggregate(path, start, lambda node, s: digest(s["before"], node, s["after"]))


def manifest(rows: DataFrame, group: str = "lang", order: str = "doc_id", fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """``record, leaf, subroot, root, path`` for each row of ``rows``.

    ``record`` holds all columns of the row, so no name can clash. ``path``
    lists, level by level up to the root, the joined digests before and after
    the node; ``fold`` leads from a leaf to the root with it. Groups are in
    bytewise order with the missing group first. Within a group rows ascend by
    ``order``, missing values first and ties by their digest, so repeated rows
    and the order of the input don't change the root. A table without rows
    gives none.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = rows.select(tree.alias("tree"), F.col(order).alias("key"), leaf(*[F.col(f) for f in fields]).alias("digest"), F.struct(*rows.columns).alias("record"))
    return _manifest(rows)


def _manifest(rows: DataFrame) -> DataFrame:
    """As ``manifest``, from ``tree, key, digest, record``."""
    rows = ranked(rows, ["key", "digest"], ["tree"], "place").withColumn("place", F.col("place") - 1)
    sizes = written(rows.groupBy("tree").agg(F.count("*").alias("n")), "manifest_sizes")
    levels, roots = _tree(rows.select("tree", "place", "digest").join(broadcast_if_small(sizes), "tree"))
    roots = written(roots.withColumnRenamed("digest", "subroot"), "manifest_subroots")

    top = ranked(roots, ["tree"], name="place").select(F.lit("").alias("tree"), (F.col("place") - 1).alias("place"), F.struct("tree", "height", "subroot").alias("group"))
    n = F.lit(sizes.count()).cast("long")
    upper, root = _tree(top.select("tree", "place", F.col("group.subroot").alias("digest"), n.alias("n")))
    root = root.withColumn("path", F.array().cast(_PATH))
    top = _with_paths(top, upper, root).crossJoin(F.broadcast(root.select(F.col("digest").alias("root"))))  # one root
    roots = written(top.select("group.*", "root", "path"), "manifest_roots")

    found = _with_paths(rows.select("tree", "place", "digest", "record"), levels, roots)
    return found.join(broadcast_if_small(roots.select("tree", "subroot", "root")), "tree").select("record", F.col("digest").alias("leaf"), "subroot", "root", "path")


def tampered_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its proof in the manifest, and whether the proof holds after a third of the texts were put in lower case."""
    docs = table(spark, data_dir, "documents").select(*FIELDS)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.translate("text", letters, letters.lower())).otherwise(F.col("text"))
    # Texts are read once: only digests travel on.
    changed = leaf(*[text if f == "text" else F.col(f) for f in FIELDS])
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    rows = docs.select(tree.alias("tree"), F.col("doc_id").alias("key"), leaf(*[F.col(f) for f in FIELDS]).alias("digest"), F.struct("doc_id", changed.alias("changed")).alias("record"))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    out = _manifest(rows).select(F.col("record.doc_id").alias("doc_id"), "leaf", "subroot", "root", digest(siblings).alias("proof_sha256"), fold(F.col("record.changed"), F.col("path")).alias("folded_root"))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))
