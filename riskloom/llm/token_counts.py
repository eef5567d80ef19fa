"""Token totals for every context limit from one exact histogram of text lengths."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cached_property

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.common import share, table, written
from riskloom.operators.joins import broadcast_if_small

# How the byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Lengths that one window sums up; their totals are summed in a second, small one.
SPAN = 1024


class ByteTokens:
    """A byte-level vocabulary, ready to encode once per worker."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}

    @cached_property
    def encoding(self):
        import tiktoken

        return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})


def count_tokens(spark: SparkSession, tokens: ByteTokens, text: Column) -> Column:
    """Number of tokens of each text; 0 for a missing or empty one."""
    shared = share(spark, tokens)

    @F.pandas_udf("long")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = shared().encoding.encode_ordinary
        for texts in batches:
            yield pd.Series([len(encode(t)) if t else 0 for t in texts], dtype="int64")

    return run(text)


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row for each length in ``n_tokens``, with what holds if texts are cut at that length.

    ``n_docs`` texts have this length and ``docs_over`` more. ``share_within``
    is the share of texts that stay whole, so the first row with at least 0.5
    has the median. ``total_cut`` counts all tokens that remain after cutting.
    ``total`` counts all. An empty input gives no rows.
    """
    # Written once, as each use of it would encode every text again.
    each = written(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")), "token_lengths").withColumn("span", F.floor(F.col("n_tokens") / SPAN))
    spans = each.groupBy("span").agg(F.sum("n_docs").alias("docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("tokens"))
    after = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    spans = spans.select(
        "span", *[F.coalesce(F.sum(c).over(after), F.lit(0)).alias(f"{c}_later") for c in ("docs", "tokens")], *[F.sum(c).over(everything).alias(f"all_{c}") for c in ("docs", "tokens")]
    )
    higher = Window.partitionBy("span").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    over = F.col("docs_later") + F.coalesce(F.sum("n_docs").over(higher), F.lit(0))
    tokens_over = F.col("tokens_later") + F.coalesce(F.sum(F.col("n_docs") * F.col("n_tokens")).over(higher), F.lit(0))
    return each.join(broadcast_if_small(spans), "span").select(
        "n_tokens", "n_docs", over.alias("docs_over"), ((F.col("all_docs") - over) / F.col("all_docs")).alias("share_within"),
        (F.col("all_tokens") - tokens_over + over * F.col("n_tokens")).alias("total_cut"), F.col("all_tokens").alias("total"),
    )


def totals_at(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Tokens that remain if texts are cut at each of ``limits``, whether or not a text has that length."""
    sums = [F.coalesce(F.sum(F.least("n_tokens", F.lit(n)) * F.col("n_docs")), F.lit(0)) for n in limits]
    return histogram.agg(F.array(*[F.struct(F.lit(n).alias("limit"), s.alias("total_cut")) for n, s in zip(limits, sums)]).alias("t")).select(F.inline("t"))


def document_token_histogram(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Length histogram of all documents. The vocabulary defaults to ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR."""
    tokens = ByteTokens(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return length_histogram(table(spark, data_dir, "documents").select(count_tokens(spark, tokens, F.col("text")).alias("n_tokens")))
