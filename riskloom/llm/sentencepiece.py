"""Encoding and decoding with a SentencePiece model.

An Aho-Corasick automaton holds all pieces of the vocabulary. It reads a
text once and reports, at each position, every piece that ends there; each
report relaxes the best segmentation known for that position (Viterbi).

* Unigram models: the best segmentation has the highest sum of piece scores.
* BPE models: the scores only order the merges. The first pieces of an encoded
  text are the encoding of the text they cover, so each position has exactly
  one valid last piece: the one that stays apart from the piece before it when
  the two are merged on their own. The same pass relaxes that choice and gives
  what the merges would give.

A text is first cut where no piece of the vocabulary can cross, and each
distinct stretch is encoded once per worker and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import share, table

SPACE = "▁"
# Piece kinds in a model file: 1 normal, 2 unknown, 3 control, 4 user defined, 5 unused, 6 byte.
NORMAL, UNKNOWN, BYTE = 1, 2, 6
UNIGRAM, BPE = 1, 2
# Remembered stretches per worker, and the longest of them; the memory starts afresh when it is full. It takes under 100 MB.
MEMORY, LONGEST = 100_000, 60


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary and settings of one model file."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    algorithm: int
    add_prefix: bool

    # Built where they are first used, and kept with a broadcast model between the tasks of a worker.
    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self)

    @cached_property
    def id_bytes(self) -> list[bytes]:
        """What each id stands for in a decoded text."""
        normal = [p.replace(SPACE, " ").encode() if k == NORMAL else b"" for p, k in zip(self.pieces, self.kinds)]
        for byte, i in self.byte_ids.items():
            normal[i] = bytes([byte])
        return normal

    @cached_property
    def byte_ids(self) -> dict[int, int]:
        return {int(p[3:5], 16): i for i, (p, k) in enumerate(zip(self.pieces, self.kinds)) if k == BYTE}

    @cached_property
    def unknown_id(self) -> int:
        return self.kinds.index(UNKNOWN)


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        size = {1: 8, 5: 4}.get(key & 7)
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = varint() if size is None else size
            yield key >> 3, data[at : at + size]
            at += size


def load_model(path: str) -> PieceModel:
    """Read a ``.model`` file. Only models that keep the text as it is are supported."""
    import struct

    with open(path, "rb") as f:
        data = f.read()
    pieces, scores, kinds, algorithm, add_prefix = [], [], [], UNIGRAM, True
    for field, value in _fields(data):
        if field == 1:
            piece = {1: b"", 2: b"\0\0\0\0", 3: NORMAL} | dict(_fields(value))
            pieces.append(piece[1].decode())
            scores.append(struct.unpack("<f", piece[2])[0])
            kinds.append(piece[3])
        elif field == 2:
            algorithm = dict(_fields(value)).get(3, UNIGRAM)
        elif field == 3:
            rules = {2: b"", 3: 1, 4: 1, 5: 1} | dict(_fields(value))
            if rules[2] or rules[4] or not rules[5]:
                raise ValueError(f"{path} rewrites texts before encoding them")
            add_prefix = bool(rules[3])
    if algorithm not in (UNIGRAM, BPE):
        raise ValueError(f"{path} is neither a unigram nor a BPE model")
    return PieceModel(tuple(pieces), tuple(scores), tuple(kinds), algorithm, add_prefix)


class Encoder:
    """Encodes texts with a model. Built once per task."""

    def __init__(self, model: PieceModel):
        import ahocorasick

        self.model = model
        self.ids = {p: i for i, (p, k) in enumerate(zip(model.pieces, model.kinds)) if k == NORMAL and p}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.stretch = re.compile(self._stretches(), re.DOTALL)
        self.bytes = model.byte_ids
        self.unknown = model.unknown_id
        self.worst = min((model.scores[i] for i in self.ids.values()), default=0.0) - 10.0
        self.seen: dict[str, tuple[int, ...]] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.singles = {p for p in self.ids if len(p) == 1}
        self.joins: dict[int, bool] = {}

    def _stretches(self) -> str:
        """Pattern of the longest stretches whose borders no piece crosses.

        Borders are those before a space mark, between a letter or digit and
        another sign, and around control characters without a piece. If a
        piece crosses one of the first two, that border isn't used.
        """
        pairs = {pair for p in self.ids for pair in zip(p, p[1:])}
        if any(a != SPACE and b == SPACE for a, b in pairs):
            return ".+"
        tied = "".join(sorted({re.escape(a) for a, b in pairs if a.isalnum() and not b.isalnum()}))
        known = {c for p in self.ids for c in p}
        lone = "".join(f"\\x{c:02x}" for c in range(32) if chr(c) not in known) or "\\x00"
        word, sign = f"[^\\W_{tied}]", f"(?:(?![{SPACE}{lone}])[\\W_{tied}])"
        return f"{SPACE}*(?:{sign}+{word}*|{word}+)|{SPACE}+|[{lone}]"

    def encode(self, text: str | None) -> list[int]:
        """Piece ids of a text; none for a missing or empty one."""
        if not text:
            return []
        text = text.replace(" ", SPACE)
        if self.model.add_prefix:
            text = SPACE + text
        out: list[int] = []
        seen = self.seen
        for part in self.stretch.findall(text):
            ids = seen.get(part)
            if ids is None:
                if len(seen) >= MEMORY:
                    seen.clear()
                ids = tuple(self._segment(part))
                if len(part) <= LONGEST:
                    seen[part] = ids
            out.extend(ids)
        return out

    def _segment(self, text: str) -> list[int]:
        if self.model.algorithm == BPE and self.singles.issuperset(text):
            return self._merged_ids(text)
        starts = self._merged(text) if self.model.algorithm == BPE else self._likeliest(text)
        parts, end = [], len(text)
        while end:
            parts.append(text[starts[end] : end])
            end = starts[end]
        out: list[int] = []
        for part in reversed(parts):
            if part in self.ids:
                out.append(self.ids[part])
            elif self.bytes:
                out.extend(self.bytes[b] for b in part.encode("utf-8", "replace"))
            elif not out or out[-1] != self.unknown:
                out.append(self.unknown)
        return out

    def _ends(self, text: str) -> Iterator[tuple[int, list[int]]]:
        """For each end position in order, the starts of the pieces that end there, and of the single character."""
        at, starts = 1, []
        for last, (_, size) in self.automaton.iter(text):
            while at <= last:
                yield at, starts if at - 1 in starts else [*starts, at - 1]
                at, starts = at + 1, []
            starts.append(last + 1 - size)
        while at <= len(text):
            yield at, starts if at - 1 in starts else [*starts, at - 1]
            at, starts = at + 1, []

    def _likeliest(self, text: str) -> list[int]:
        """Where the last piece starts, by end position, in the segmentation with the highest score."""
        best, back = [0.0] + [float("-inf")] * len(text), [0] * (len(text) + 1)
        for end, starts in self._ends(text):
            for start in starts:
                i = self.ids.get(text[start:end])
                score = best[start] + (self.worst if i is None else self.model.scores[i])
                if score > best[end]:
                    best[end], back[end] = score, start
        return back

    def _merged_ids(self, text: str) -> list[int]:
        """Ids that the merges give, for a text whose characters are all pieces."""
        pieces, joins, width = self.model.pieces, self.joins, len(self.model.pieces)
        last = [-1] * (len(text) + 1)  # id of the last piece of each encoded start of the text
        for at, (i, size) in self.automaton.iter(text):
            if last[at + 1] >= 0:
                continue
            start = at + 1 - size
            pair = last[start] * width + i if start else -1 - i
            ok = joins.get(pair)
            if ok is None:
                if len(joins) >= 4 * MEMORY:
                    joins.clear()
                before = [pieces[last[start]]] if start else []
                ok = joins[pair] = self._merge("".join(before) + pieces[i]) == [*before, pieces[i]]
            if ok:
                last[at + 1] = i
        out, end = [], len(text)
        while end:
            out.append(last[end])
            end -= len(pieces[last[end]])
        return out[::-1]

    def _merged(self, text: str) -> list[int]:
        """Where the last piece starts, by end position, in the segmentation that the merges give."""
        back, apart = [0] * (len(text) + 1), self.apart
        for end, starts in self._ends(text):
            for start in starts:
                if start == 0:
                    if end == 1 or self._stays(text[:end]):
                        back[end] = 0
                        break
                    continue
                pair = text[back[start] : start], text[start:end]
                ok = apart.get(pair)
                if ok is None:
                    if len(apart) >= 4 * MEMORY:
                        apart.clear()
                    ok = apart[pair] = self._merge(pair[0] + pair[1]) == list(pair)
                if ok:
                    back[end] = start
                    break
        return back

    def _stays(self, piece: str) -> bool:
        return self._merge(piece) == [piece]

    def _merge(self, text: str) -> list[str]:
        """Merge the neighbours with the best joint score, leftmost first, until none is a piece. For short texts."""
        parts, ids, scores = list(text), self.ids, self.model.scores
        while True:
            found = [(-scores[ids[p]], i) for i, p in enumerate(map(str.__add__, parts, parts[1:])) if p in ids]
            if not found:
                return parts
            _, at = min(found)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]


def decode_ids(model: PieceModel, ids: list[int]) -> str:
    """The text of piece ids; bytes that aren't UTF-8 become replacement characters."""
    text = b"".join(map(model.id_bytes.__getitem__, ids)).decode("utf-8", "replace")
    return text[1:] if model.add_prefix and text.startswith(" ") else text


def encode_texts(spark: SparkSession, model: PieceModel, text: Column) -> Column:
    """Array of piece ids for each text; an empty array for a missing or empty text."""
    shared = share(spark, model)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = shared().encoder
        for texts in batches:
            yield pd.Series([encoder.encode(t) for t in texts], dtype=object)

    return encode(text)


def decode_texts(spark: SparkSession, model: PieceModel, ids: Column) -> Column:
    """Text of each array of piece ids; an empty text for a missing or empty array."""
    shared = share(spark, model)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series([decode_ids(shared(), [] if r is None else [int(i) for i in r]) for r in rows], dtype=object)

    return decode(ids)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """One row per document: ``doc_id, token_ids, n_tokens, round_trip``.

    ``round_trip`` says whether decoding the ids gives the text again, which
    it does for every text: a missing one counts as empty. Repeated rows stay;
    other columns of ``docs`` are not read.
    """
    spark, model = docs.sparkSession, load_model(model_path)
    shared = share(spark, model)

    @F.pandas_udf("token_ids array<int>, n_tokens long, round_trip boolean")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = shared().encoder
        for texts in batches:
            ids, same = [], []
            for t in texts:
                found = encoder.encode(t)
                same.append(decode_ids(encoder.model, found) == (t or ""))
                ids.append(np.array(found, np.int32))
            yield pd.DataFrame({"token_ids": pd.Series(ids, dtype=object), "n_tokens": [len(i) for i in ids], "round_trip": same})

    return docs.select("doc_id", run("text").alias("r")).select("doc_id", "r.*")


def encoded_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document as piece ids. The model defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    return encode_documents(table(spark, data_dir, "documents"), model_path or default_model())


def default_model() -> str:
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
