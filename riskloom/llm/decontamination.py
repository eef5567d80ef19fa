"""Benchmark items inside documents, also with small edits.

An item may differ by ``k`` edits, one for every ``PIECE`` characters less one.
It is cut into ``k + 1`` pieces; whatever the edits, one piece stays intact. An
Aho-Corasick automaton finds all pieces in one pass over a text, and Myers'
bit-parallel distance verifies the surroundings of each hit.

Case and white space don't count: both sides are compared in lower case with
one space between words, and positions refer to that form.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import share, table

PIECE = 12
# Shorter items are everyday phrases; finding one says nothing.
SHORTEST = 30
# Characters of items searched for at once; more items take further passes.
BLOCK = 8_000_000
MATCHES = "array<struct<item_id: long, start: int, end: int, edits: int>>"


def plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def edit_budget(item: str) -> int:
    return max(0, len(item) // PIECE - 1)


def closest(item: str, text: str) -> tuple[int, int]:
    """Fewest edits between ``item`` and any part of ``text``, and where the first such part ends."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, high = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits = full, 0, len(item)
    best = edits, 0
    for at, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        cross = (((equal & up) + up) ^ up) | equal | down
        plus, minus = down | ~(cross | up) & full, up & cross
        edits += bool(plus & high) - bool(minus & high)
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | ~((equal | down) | plus) & full, plus & (equal | down)
        if edits < best[0]:
            best = edits, at
    return best


def searcher(items: list[tuple[int, str]]) -> Callable[[str], list[tuple[int, int, int, int]]]:
    """A function that gives ``item_id, start, end, edits`` of every item in a plain text."""
    import ahocorasick

    pieces: dict[str, list[tuple[int, int]]] = {}
    for n, (_, item) in enumerate(items):
        k = edit_budget(item)
        cuts = [len(item) * i // (k + 1) for i in range(k + 2)]
        for a, b in zip(cuts, cuts[1:]):
            pieces.setdefault(item[a:b], []).append((n, a))
    automaton = ahocorasick.Automaton()
    for piece, where in pieces.items():
        automaton.add_word(piece, (len(piece), where))
    automaton.make_automaton()

    def search(text: str) -> list[tuple[int, int, int, int]]:
        found, looked, failed = [], {}, set()
        for last, (size, where) in automaton.iter(text) if pieces else ():
            for n, offset in where:
                start = last + 1 - size - offset
                # Pieces of one place point to the same start, or close to it if edits lie between them.
                if start < looked.get(n, start) or (n, start) in failed:
                    continue
                item_id, item = items[n]
                k = edit_budget(item)
                if text.startswith(item, max(start, 0)) and start >= 0:
                    found.append((item_id, start, start + len(item), 0))
                    looked[n] = start + len(item) - k
                    continue
                low = max(0, start - k)
                edits, end = closest(item, text[low : start + len(item) + k])
                if edits <= k:
                    back, size_ = closest(item[::-1], text[low : low + end][::-1])
                    found.append((item_id, low + end - size_, low + end, edits))
                    looked[n] = low + end - k
                else:
                    failed.add((n, start))
        return found

    return search


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The distinct items in plain form, in blocks of about ``BLOCK`` characters."""
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = total // BLOCK + 1
    for block in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block).collect()
        found = sorted({(r.item_id, plain(r.text)) for r in rows})
        yield [(i, t) for i, t in found if len(t) >= SHORTEST]


def _matches(spark: SparkSession, items: list[tuple[int, str]], text: Column) -> Column:
    shared = share(spark, items)

    @F.pandas_udf(MATCHES)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        search = searcher(shared())
        for texts in batches:
            yield pd.Series([search(plain(t)) for t in texts], dtype=object)

    return run(text)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, start, end, edits`` for every item of ``benchmark`` found in a text of ``docs``.

    Documents without a match, a missing or an empty text give no row. Items
    without text or id and those under ``SHORTEST`` characters aren't searched
    for. Repeated rows of ``docs`` repeat their matches.
    """
    found = None
    for items in _blocks(benchmark):
        part = docs.select("doc_id", F.explode(_matches(docs.sparkSession, items, F.col("text"))).alias("m")).select("doc_id", "m.*")
        found = part if found is None else found.unionByName(part)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no item of ``benchmark``, with all their columns."""
    for items in _blocks(benchmark):
        docs = docs.where(F.size(_matches(docs.sparkSession, items, F.col("text"))) == 0)
    return docs


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in the documents."""
    return benchmark_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
