"""Found stretches of text, as arrays of ``kind, start, end, base``."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Positions count code points; the end is exclusive. ``base`` marks spans of the fixed patterns.
SPANS = "array<struct<kind: string, start: int, end: int, base: boolean>>"
Span = tuple[str, int, int, bool]


def spans_udf(text: Column, finder: Callable[[], Callable[[str], list[Span]]]) -> Column:
    """Spans of each text; none in a missing or empty one. ``finder`` is called once per task."""

    @F.pandas_udf(SPANS)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = finder()
        for texts in batches:
            yield pd.Series([find(t) if t else [] for t in texts], dtype=object)

    return run(text)


def sorted_spans(spans: list[Span], kinds: Sequence[str]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def without_overlaps(added: list[Span], base: list[Span]) -> list[Span]:
    """The spans of ``added`` that touch none of ``base``."""
    edges = sorted((s[1], s[2]) for s in base)
    out, at = [], 0
    far = 0
    for span in sorted(added, key=lambda s: s[1]):
        while at < len(edges) and edges[at][0] < span[2]:
            far = max(far, edges[at][1])
            at += 1
        if far <= span[1]:
            out.append(span)
    return out


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def base_spans(spans: Column) -> Column:
    return F.filter(spans, lambda s: s["base"])


def base_count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["base"] & (s["kind"] == kind))).cast("long")
