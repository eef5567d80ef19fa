"""Secrets in texts: keyword search first, patterns only where a keyword stands.

An Aho-Corasick automaton finds the keywords and token prefixes in one pass.
At each hit a pattern is matched from that very position. Tokens that embed a
checksum count only if it is right, which rules out look-alikes.
"""

from __future__ import annotations

import re
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import table
from riskloom.llm.spans import Span, base_count, base_spans, joined, sorted_spans, spans_udf, without_overlaps

KINDS = ("assign", "access", "hex", "checked_token")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS_PREFIX = "AKIA"
# Prefixes of public token formats that end with a CRC-32 of their random part, in six base-62 digits.
CHECKED_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

_ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CHECKED = re.compile(r"[a-z]{3}_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_UPPER = {c: c + 32 for c in range(65, 91)}


def checksum(part: str) -> str:
    """Six base-62 digits of the CRC-32 of ``part``."""
    value, out = zlib.crc32(part.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = BASE62[digit] + out
    return out


def _finder():
    import ahocorasick

    words = ahocorasick.Automaton()
    for kind, group in (("assign", ASSIGN_WORDS), ("access", [ACCESS_PREFIX.lower()]), ("checked_token", CHECKED_PREFIXES)):
        for word in group:
            words.add_word(word, (kind, len(word)))
    words.make_automaton()

    def find(text: str) -> list[Span]:
        low = text.lower()
        if len(low) != len(text):  # a few letters grow in lower case and would shift positions
            low = text.translate(_UPPER)
        base: list[Span] = [("hex", *m.span(), True) for m in _HEX.finditer(text)]
        added: list[Span] = []
        free = {"assign": 0, "access": 0}
        for last, (kind, size) in words.iter(low):
            start = last + 1 - size
            if kind == "checked_token":
                found = _CHECKED.match(text, start)
                if found and checksum(found[1]) == found[2]:
                    added.append((kind, *found.span(), False))
            elif start >= free[kind]:
                found = (_ASSIGN if kind == "assign" else _ACCESS).match(text, start)
                if found:
                    free[kind] = found.end()
                    if len(found[1]) >= 6 if kind == "assign" else len(found[0]) >= 20:
                        base.append((kind, *found.span(), True))
        return sorted_spans(base + without_overlaps(added, base), KINDS)

    return find


def find_secrets(text: Column) -> Column:
    """Spans of secrets in each text, by start. See ``spans.SPANS``."""
    return spans_udf(text, _finder)


def secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for each row of ``docs``; a missing or empty text has no spans. Other columns are not read."""
    return docs.select("doc_id", find_secrets(F.col("text")).alias("spans"))


def without_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``, and ``n_chars`` counted anew where a text changed.

    All rows and columns stay; a missing text stays missing.
    """

    @F.pandas_udf("string")
    def clean(texts):
        import pandas as pd

        find, out = _finder(), []
        for text in texts:
            spans = find(text) if text else []
            parts, free = [], 0
            for _, start, end, _ in spans:
                if start >= free:
                    parts += [text[free:start], mask]
                free = max(free, end)
            out.append("".join([*parts, text[free:]]) if spans else text)
        return pd.Series(out, dtype=object)

    out = docs.withColumn("text", F.struct(F.col("text").alias("old"), clean("text").alias("new")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("text.old") != F.col("text.new"), F.length("text.new").cast("long")).otherwise(F.col("n_chars")))
    return out.withColumn("text", F.col("text.new"))


def secrets_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and hash of the pattern spans, and all spans as text."""
    spans = F.col("spans")
    return secrets(table(spark, data_dir, "documents")).select(
        "doc_id", *[base_count(spans, k).alias(f"n_{k}") for k in KINDS[:3]], F.sha2(joined(base_spans(spans)), 256).alias("base_sha256"), joined(spans).alias("spans")
    )
