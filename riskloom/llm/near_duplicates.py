"""Groups of documents whose five-word shingles are nearly the same.

1. Every text gets a sketch of its shingle set by fast similarity sketching:
   in each of the first ``SIZE`` passes every shingle falls into one hashed
   place and the smallest value stays; in the following ``SIZE`` passes all
   shingles fall into one given place, so no place stays empty. It ends after
   the first pass that leaves none empty, mostly the first or second.
2. Texts that agree in a band of the sketch meet in a bucket. Buckets with
   the same members count once.
3. In each bucket every text is paired with a few seeded hubs, which makes
   the pairs linear in the bucket. Pairs whose sketches can't belong to
   similar texts fall; the rest is compared on the full shingle sets.
4. What these links leave apart within a bucket is then compared across the
   parts, so a link between different texts isn't lost to the choice of hubs.

Copies of a text are one node throughout, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import table, written
from riskloom.llm.components import components, meetings
from riskloom.operators.joins import broadcast_if_small

WORDS = 5
# Shared part of the union, in percent, from which texts are similar unless a caller says otherwise.
PERCENT = 85
SIZE = 150
# Share of links between texts that are just similar enough which the bands may miss.
MISSED = 1e-5
HUBS = 3
# By so much the agreeing share of a sketch may lie below the similarity: six standard deviations or more,
# which similar texts exceed far more rarely than bands miss them.
SLACK = 0.2
BLOCK, CHUNK = 100, 8192
_MIX, _WEIGHTS = 0x9E3779B97F4A7C15, (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)


def band_rows(percent: int) -> int:
    """Places in a band: the most for which texts of this similarity still meet, but for a share of ``MISSED``."""
    return max(r for r in range(1, SIZE + 1) if SIZE % r == 0 and (r == 1 or (1 - (percent / 100) ** r) ** (SIZE // r) <= MISSED))


def _mixed(x: np.ndarray, seed: int) -> np.ndarray:
    x = x + np.uint64((seed * _MIX + 1) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(_WEIGHTS[0])
    x = (x ^ (x >> np.uint64(27))) * np.uint64(_WEIGHTS[1])
    return x ^ (x >> np.uint64(31))


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def shingles(words: list[bytes]) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; of the whole text if it has fewer."""
    import xxhash

    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(WORDS, len(words))
    total = np.zeros(len(h) - n + 1, np.uint64)
    for k in range(n):
        total += h[k : len(h) - n + 1 + k] * np.uint64(_WEIGHTS[k])
    return np.unique(_mixed(total, n))


def sketch(items: np.ndarray) -> np.ndarray:
    """``SIZE`` places, each the earliest pass and smallest hash that reached it."""
    empty = np.uint64(2**64 - 1)
    places = np.full(SIZE, empty)
    for turn in range(2 * SIZE):
        h = _mixed(items, turn + 1)
        value = (h >> np.uint64(9)) | np.uint64(turn << 55)
        if turn < SIZE:
            np.minimum.at(places, ((h & np.uint64(0xFFFFFFFF)) * np.uint64(SIZE) >> np.uint64(32)).astype(np.int64), value)
        else:
            places[turn - SIZE] = min(places[turn - SIZE], value.min())
        if not (places == empty).any():
            break
    return places


def _sketched(text: Column, width: int) -> Column:
    """Hash of the words, size of the shingle set, bands of ``width`` places, and a byte for each place of the sketch."""
    names = "key binary, n_shingles long, bands array<long>, sketch binary"

    @F.pandas_udf(names)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import xxhash

        for texts in batches:
            rows = []
            for text in texts:
                words = split_words(text)
                items = shingles(words)
                if not len(items):
                    rows.append((None, 0, None, None))
                    continue
                places = sketch(items)
                bands = [xxhash.xxh3_64_intdigest(places[i : i + width].tobytes(), i) - 2**63 for i in range(0, SIZE, width)]
                rows.append((xxhash.xxh3_128_digest(b" ".join(words)), len(items), bands, _mixed(places, 0).astype(np.uint8).tobytes()))
            yield pd.DataFrame(rows, columns=["key", "n_shingles", "bands", "sketch"])

    return run(text)


def _alike(a: Column, b: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """Whether two sketches can belong to similar texts."""

    @F.pandas_udf("boolean")
    def run(a: pd.Series, b: pd.Series, n: pd.Series, m: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=bool)
        x, y = (np.frombuffer(b"".join(s), np.uint8).reshape(-1, SIZE) for s in (a, b))
        near = (x == y).mean(axis=1) >= percent / 100 - SLACK
        return pd.Series(near & (100 * np.minimum(n, m) >= percent * np.maximum(n, m)))

    return run(a, b, size_a, size_b)


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        found, last, x = [], None, None
        for s, t in zip(a, b):
            if s is not last:
                last, x = s, shingles(split_words(s))
            y = shingles(split_words(t))
            both = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(found, dtype=bool)

    left, right = (texts.select(F.col("key").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")
    return pairs.join(left, "a").join(right, "b").where(similar("text_a", "text_b")).select("a", "b")


def shared_items(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Size of the intersection of every set in ``left`` with every set in ``right``, in bounded memory."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, item = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]
    out = np.zeros((len(left), len(right)))
    for low in range(0, int(item[-1]) + 1, CHUNK):
        part = slice(*np.searchsorted(item, [low, low + CHUNK]))
        has = np.zeros((len(sets), CHUNK), np.float32)
        has[owner[part], item[part] - low] = 1
        out += has[left] @ has[right].T
    return out


def _across(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between different parts of one bucket, compared on the full shingle sets.

    ``members`` names the part (``root``) of each text in a bucket. Of the
    links between the same two parts within a block, one is returned.
    """
    cells = meetings(members.select("bucket", "key", "root"), BLOCK)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = (np.flatnonzero(rows.side == side) for side in (0, 1))
        if not len(left) or not len(right):
            return pd.DataFrame({"a": [], "b": []})
        sets = [shingles(split_words(t)) for t in rows.text]
        size = np.array([len(x) for x in sets])
        _, part = np.unique(rows.root.to_numpy(), return_inverse=True)
        both = shared_items(sets, left, right)
        i, j = np.nonzero((100 * both >= percent * (size[left][:, None] + size[right] - both)) & (part[left][:, None] != part[right]))
        _, one = np.unique(part[left[i]] * len(rows) + part[right[j]], return_index=True)
        key = rows.key.to_numpy()
        return pd.DataFrame({"a": key[left[i[one]]], "b": key[right[j[one]]]})

    return cells.join(texts, "key").groupBy("bucket", "i", "j").applyInPandas(links, "a binary, b binary")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id, group`` for each row of ``docs`` (``doc_id``, ``text``).

    Texts are similar when their shingle sets share at least ``percent`` of
    a hundred parts of their union. ``component_id`` is the smallest ``doc_id`` that similar
    texts lead to, the row's own included. A missing, empty or blank text has
    no shingles and stays alone, without a ``group``. Rows with equal words are one node, also if
    they repeat a ``doc_id`` or lack it; a group whose rows all lack it has no
    id. Other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    rows = written(docs.select("doc_id", F.xxhash64("text").alias("h"), _sketched(F.col("text"), band_rows(percent)).alias("s")).select("doc_id", "h", "s.*"), "sketches")
    nodes = written(rows.where("n_shingles > 0").groupBy("key").agg(
        F.min(F.struct("h", "doc_id")).alias("from"), F.min("doc_id").alias("first"), F.max("n_shingles").alias("n_shingles"), F.min("bands").alias("bands"), F.min("sketch").alias("sketch")
    ), "sketched_texts")

    # One bucket for each set of two or more texts that agree in a band.
    dealt = nodes.select("key", F.posexplode("bands").alias("band", "value")).select("key", F.xxhash64("band", "value").alias("bucket"))
    hubs = [F.min(F.struct(F.xxhash64("key", F.lit(i)), "key"))["key"].alias(f"hub{i}") for i in range(HUBS)]
    buckets = dealt.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("key")).alias("members"), *hubs).where("n > 1")
    buckets = buckets.groupBy("n", "members", *[f"hub{i}" for i in range(HUBS)]).agg(F.min("bucket").alias("bucket"))
    hubs = F.array_distinct(F.array(*[f"hub{i}" for i in range(HUBS)]))
    members = written(dealt.join(buckets.select("bucket", "n", hubs.alias("hubs")), "bucket"), "sketch_buckets")

    pairs = members.select("key", F.explode("hubs").alias("hub")).where("key != hub")
    pairs = pairs.select(F.least("key", "hub").alias("a"), F.greatest("key", "hub").alias("b")).distinct()
    seen = [nodes.select(F.col("key").alias(k), F.col("sketch").alias(f"sketch_{k}"), F.col("n_shingles").alias(f"size_{k}")) for k in "ab"]
    pairs = pairs.join(seen[0], "a").join(seen[1], "b").where(_alike(F.col("sketch_a"), F.col("sketch_b"), F.col("size_a"), F.col("size_b"), percent))
    pairs = written(pairs.select("a", "b"), "similar_sketches")

    # Only texts that meet another in a bucket are moved.
    needed = members.select("key").distinct().join(nodes.select("key", "from"), "key").select("key", F.col("from.h").alias("h"), F.col("from.doc_id").alias("id"))
    texts = docs.withColumn("hash", F.xxhash64("text")).join(broadcast_if_small(needed), (F.col("hash") == F.col("h")) & F.col("doc_id").eqNullSafe(F.col("id")))
    texts = written(texts.select("key", "text").dropDuplicates(["key"]), "compared_texts")

    links = written(_confirmed(pairs, texts, percent), "similar_texts")
    found = components(links)
    # In the smallest buckets every pair holds a hub.
    named = members.where(F.size("hubs") < F.col("n") - 1).join(found, members["key"] == found["node"], "left").select("bucket", "key", F.coalesce("root", "key").alias("root"))
    found = components(links.unionByName(_across(named, texts, percent)))

    first = nodes.select("key", "first").join(found, F.col("key") == F.col("node"), "left").select("key", "first", F.coalesce("root", "key").alias("root"))
    least = first.groupBy("root").agg(F.min("first").alias("component"))
    named = first.join(least, "root").select("key", "component", F.col("root").alias("group"))
    out = rows.join(named, "key", "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return out.select("doc_id", F.col("h").alias("text_hash"), "n_shingles", own.alias("component_id"), "group")


def without_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row of each group of similar texts, the one with the smallest ``doc_id``, with all its columns.

    Rows without words all stay. Columns of ``docs`` named ``_near`` and ``_hash`` aren't allowed.
    """
    rows = written(near_duplicates(docs, percent).where("group IS NOT NULL").groupBy("group", "doc_id", "text_hash").agg(F.count("*").alias("copies")), "near_duplicates")
    first = rows.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_hash")).alias("first"))
    rows = rows.join(first, "group").select("doc_id", "text_hash", "copies", (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))).alias("stays"))
    marks = rows.where("not stays OR copies > 1").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.when(F.col("stays"), "again").otherwise("goes").alias("_near"))
    marked = docs.join(broadcast_if_small(marks), (F.xxhash64(docs["text"]) == F.col("_hash")) & docs["doc_id"].eqNullSafe(F.col("_id")), "left")
    once = marked.where("_near IS NULL").select(*[docs[c] for c in docs.columns])
    again = marked.where("_near = 'again'").dropDuplicates(["_id", "_hash"]).select(*[docs[c] for c in docs.columns])
    return once.unionByName(again)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates; ``kept`` marks the one that stands for the group."""
    groups = near_duplicates(table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
