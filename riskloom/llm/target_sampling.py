"""Importance resampling of a corpus towards the word distribution of target texts.

1. Word runs of all documents and of all target texts are counted in hashed
   buckets. A bucket's gain is the logarithm of its target share over its
   corpus share, as a whole number.
2. A document's weight is the sum of the gains of its runs. Its bucket counts
   are written as bit planes, one bit for each bucket: plane ``i`` holds bit
   ``i`` of every count. The gains are planes too, apart for each sign. A pair
   of planes adds the number of bits that both have set, times a power of two.
   All sums are whole numbers, so a weight is exact and equal on every machine.
3. Each weight gets seeded Gumbel noise. The highest sums are a draw without
   replacement in proportion to the importance of each document.

Only bucket counts are gathered, which have a fixed size. Ranks come from a
distributed sort.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import share, table, written
from riskloom.operators.ordered import ranked

BUCKETS = 10_000
RUN = 1
SCALE = 1000
SEED = 2024
SHORTEST = 20
PERCENT = 10
# ASCII letters in lower case and digits stay; other ASCII characters part words. Bytes above belong to other letters.
_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def run_buckets(text: str | None, run: int = RUN, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of each run of one to ``run`` words."""
    words = (text or "").encode("utf-8", "replace").translate(_BYTES).split()
    runs = list(map(crc32, words))
    for n in range(2, run + 1):
        runs += [crc32(b" ".join(words[i : i + n])) for i in range(len(words) - n + 1)]
    return len(words), np.array(runs, np.int64) % buckets


def planes(numbers: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """Bit planes of whole numbers from 0 on: row ``i`` has the bit of each place whose number has bit ``i`` set."""
    depth = int(numbers.max(initial=0)).bit_length()
    bits = np.zeros((depth, -(-size // 64) * 64), np.uint8)
    for i in range(depth):
        bits[i, places[numbers >> i & 1 == 1]] = 1
    return np.packbits(bits, axis=1).view(np.uint64)


class Gains:
    """Bit planes of signed gains, and what a bit of each plane is worth."""

    def __init__(self, gains: np.ndarray):
        every = np.arange(len(gains))
        plus, minus = (planes(np.maximum(side, 0), every, len(gains)) for side in (gains, -gains))
        self.size = len(gains)
        self.planes = np.concatenate([plus, minus])
        self.worth = np.array([1 << i for i in range(len(plus))] + [-(1 << i) for i in range(len(minus))], np.int64)

    def weight(self, found: np.ndarray) -> int:
        """Sum of the gains of the buckets in ``found``, repeats counted."""
        places, counts = np.unique(found, return_counts=True)
        total = 0
        for i, plane in enumerate(planes(counts, places, self.size)):
            common = np.bitwise_count(self.planes & plane).sum(axis=1, dtype=np.int64)
            total += int(common @ self.worth) << i
        return total


def bucket_counts(texts: DataFrame, run: int = RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all ``text`` values fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for rows in batches:
            for text in rows.text:
                total += np.bincount(run_buckets(text, run, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counts = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """``scale`` times the log ratio of smoothed target and corpus shares in each bucket, rounded down."""
    S, T, k = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(scale * math.log((t + 1) * (S + k) / ((s + 1) * (T + k)))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weighed(text: Column, held: Gains, spark: SparkSession, run: int) -> Column:
    shared = share(spark, held)

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = shared()
        for texts in batches:
            rows = []
            for text in texts:
                words, found = run_buckets(text, run, own.size)
                rows.append((words, len(found), own.weight(found)))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return weigh(text)


def resampled(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED, run: int = RUN, buckets: int = BUCKETS, shortest: int = SHORTEST, scale: int = SCALE
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for each row of ``docs``, drawn towards ``target`` (``text``).

    ``percent`` of the documents with at least ``shortest`` words are drawn,
    rounded down. ``rank`` counts them from 1, by score and then by
    ``doc_id``; the others have none. Missing and empty texts have no runs and
    weight 0. Rows that repeat a ``doc_id`` share their noise and are drawn
    one by one; a row without ``doc_id`` has no noise, and so no score, and is
    drawn last. An empty target has equal shares in all buckets. Other
    columns are not read.
    """
    spark = docs.sparkSession
    held = Gains(gains(bucket_counts(docs, run, buckets), bucket_counts(target, run, buckets), scale))
    hashed = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-scale * F.log(-F.log((hashed + 0.5) / 4294967296.0)))
    rows = docs.select("doc_id", _weighed(F.col("text"), held, spark, run).alias("w")).select("doc_id", "w.*").withColumn("score", F.col("weight") + noise)
    rows = written(rows, "weighed_documents")
    fit = F.col("n_words") >= shortest
    drawn = rows.where(fit).count() * percent // 100
    order = [F.desc("score"), F.asc("doc_id")]
    first = ranked(rows.where(fit), order).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    out = ["doc_id", "n_features", "weight", "score", "rank"]
    return first.select(out).unionByName(rows.where(~fit).withColumn("rank", F.lit(None).cast("long")).select(out))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its weight towards the benchmark texts, and its rank if it was drawn."""
    return resampled(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
