"""Personal data in texts: fixed patterns, and what a semi-Markov model adds.

The patterns find e-mail addresses, IPv4 addresses, card numbers that pass
the Luhn test, and international phone numbers. They miss other spellings,
such as a phone number without its country code. A semi-Markov conditional
random field reads the words around every digit and ``@``. It scores whole
candidate stretches of up to ``LONGEST`` words (shape, number of digits, Luhn
test, word before) and picks borders and kinds together by dynamic
programming. Its labels come from the patterns themselves, on a bounded sample
of texts, and from other spellings of what they found there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import hashed_sample, share, table
from riskloom.llm.spans import Span, base_count, base_spans, joined, sorted_spans, spans_udf, without_overlaps

KINDS = ("email", "ip", "card", "phone")
LONGEST = 5
# Texts drawn for fitting, and passes over their stretches.
SAMPLE, PASSES = 300, 4
LABELS = ("other", *KINDS)

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_GAP = re.compile(r"[\x20\x09-\x0D]")
_HOT = re.compile(r"[0-9@]")


def luhn(digits: str) -> bool:
    """The check that card numbers end with."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, leftmost first and without overlaps within a kind. Linear in the text."""
    out: list[Span] = []
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        free = found.end() if found else at + 1
        if found:
            out.append(("email", start, free, True))
        at = text.find("@", free)
    if not _HOT.search(text):
        return out
    out += [("ip", *m.span(), True) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span(), True))
    out += [("phone", *m.span(), True) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return out


def stretches(text: str) -> Iterator[list[tuple[int, int]]]:
    """Word borders around digits and ``@``: runs of such words with a word on each side."""
    words: list[tuple[int, int]] = []
    free, last = 0, -2
    hot = _HOT.search(text)
    while hot:
        start = max(text.rfind(c, free, hot.start()) for c in " \t\n\x0b\x0c\r") + 1 or free
        gap = _GAP.search(text, hot.end())
        end = gap.start() if gap else len(text)
        if words and _GAP.sub("", text[last:start]):
            yield words
            words = []
        if not words:
            before = text[max(free, start - 40) : start].split()
            if before:
                at = text.rfind(before[-1], free, start)
                words.append((at, at + len(before[-1])))
        words.append((start, end))
        free = last = end
        hot = _HOT.search(text, end)
    if words:
        yield words


def features(text: str, words: list[tuple[int, int]], i: int, j: int) -> list[str]:
    """What the model sees of the stretch of words ``i`` to ``j``, both included."""
    span = text[words[i][0] : words[j][1]].strip(".,;:!?\"'")[:120]
    digits = _digits(span)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"\d+", lambda m: str(min(len(m[0]), 9)), span))
    before = text[words[i - 1][0] : words[i - 1][1]][-12:].lower() if i else ""
    parts = span.split(".")
    return [
        "any", f"words {j - i + 1}", f"shape {shape[:40]}", f"signs {re.sub(r'[a0-9]+', '0', shape)[:30]}", f"digits {min(len(digits), 20)}",
        f"letters {'a' in shape}", f"at {span.count('@')}", f"luhn {12 <= len(digits) <= 19 and luhn(digits)}",
        f"quad {len(parts) == 4 and all(p.isdigit() and len(p) < 4 for p in parts)}", f"before {before if before.isalpha() else '-'}", f"after colon {before.endswith(':')}",
    ]


class SpanModel:
    """Weights of features by label, and of neighbouring labels."""

    def __init__(self) -> None:
        self.weights: dict[str, np.ndarray] = {}
        self.steps = np.zeros((len(LABELS), len(LABELS)))

    def scores(self, text: str, words: list[tuple[int, int]]) -> dict[tuple[int, int], tuple[list[str], np.ndarray]]:
        """Features and label scores of all stretches; only a single word can be ``other``."""
        none, out = np.zeros(len(LABELS)), {}
        for i in range(len(words)):
            for j in range(i, min(i + LONGEST, len(words))):
                seen = features(text, words, i, j)
                score = sum((self.weights.get(f, none) for f in seen), none)
                if j > i:
                    score = score.copy()
                    score[0] = -np.inf
                out[i, j] = seen, score
        return out

    def best(self, text: str, words: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
        """The likeliest cut into labelled stretches: first word, last word, label."""
        n, scores = len(words), self.scores(text, words)
        top = np.full((n + 1, len(LABELS)), -np.inf)
        top[0, 0] = 0
        back: dict[tuple[int, int], tuple[int, int]] = {}
        for j in range(n):
            for i in range(max(0, j - LONGEST + 1), j + 1):
                total = top[i][:, None] + self.steps + scores[i, j][1]
                came = total.argmax(axis=0)
                for y, value in enumerate(total.max(axis=0)):
                    if value > top[j + 1, y]:
                        top[j + 1, y], back[j + 1, y] = value, (i, int(came[y]))
        out, at, y = [], n, int(top[n].argmax())
        while at:
            i, before = back[at, y]
            out.append((i, at - 1, y))
            at, y = i, before
        return out[::-1]

    def learn(self, text: str, words: list[tuple[int, int]], truth: list[tuple[int, int, int]], rate: float) -> None:
        """One gradient step on the likelihood of the true cut."""
        n, scores = len(words), self.scores(text, words)
        ahead, behind = np.full((n + 1, len(LABELS)), -np.inf), np.full((n + 1, len(LABELS)), -np.inf)
        ahead[0, 0], behind[n] = 0, 0
        for j in range(n):
            for i in range(max(0, j - LONGEST + 1), j + 1):
                ahead[j + 1] = np.logaddexp(ahead[j + 1], np.logaddexp.reduce(ahead[i][:, None] + self.steps, axis=0) + scores[i, j][1])
        for i in range(n - 1, -1, -1):
            for j in range(i, min(i + LONGEST, n)):
                behind[i] = np.logaddexp(behind[i], np.logaddexp.reduce(self.steps + scores[i, j][1] + behind[j + 1], axis=1))
        whole = np.logaddexp.reduce(ahead[n])
        want = {(i, j): y for i, j, y in truth}
        steps = np.zeros_like(self.steps)
        for (i, j), (seen, score) in scores.items():
            each = np.exp(ahead[i][:, None] + self.steps + score + behind[j + 1] - whole)
            steps -= each
            change = -each.sum(axis=0)
            if (i, j) in want:
                change[want[i, j]] += 1
            for f in seen:
                self.weights[f] = self.weights.get(f, 0) + rate * change
        for before, (_, _, y) in zip([0, *(t[2] for t in truth)], truth):
            steps[before, y] += 1
        self.steps += rate * steps


def _spellings(text: str) -> list[tuple[str, str]]:
    """Other ways to write what the patterns found in a stretch, and everyday numbers that aren't personal data."""
    digits = _digits(text)
    out = [(f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}", "other"), (digits[:4], "other"), (f"{digits[:3]}.{digits[3:5]}", "other"), (digits[:6], "other"), (f"v{'.'.join(digits[:3])}", "other"), (f"{digits[:2]}:{digits[2:4]}", "other"), (digits[:8], "other"), (digits[:10], "other"), (f"{digits[:5]}-{digits[5:8]}", "other")]
    if text.startswith("+") and len(digits) >= 10:
        a, b, c = digits[-10:-7], digits[-7:-4], digits[-4:]
        out += [(f"({a}) {b}-{c}", "phone"), (f"{a}-{b}-{c}", "phone"), (f"{a}.{b}.{c}", "phone"), (f"{a} {b} {c}", "phone")]
    elif "@" in text:
        name, _, host = text.partition("@")
        out = [(f"{name} @ {host}", "email"), (f"{name}@ {host}", "email")]
    return [(s, kind) for s, kind in out if s and len(digits) >= 10 or "@" in s]


def fit(texts: list[str]) -> SpanModel:
    """A model fitted on what the patterns find in ``texts``. Always the same for the same texts."""
    model, cases = SpanModel(), []

    def add(text: str, spans: list[Span]) -> None:
        for words in stretches(text):
            words, truth, i = words[:40], [], 0
            while i < len(words):
                hit = next((s for s in spans if s[1] < words[i][1] and s[2] > words[i][0]), None)
                j = i
                while hit and j + 1 < len(words) and words[j + 1][0] < hit[2] and j - i + 1 < LONGEST:
                    j += 1
                truth.append((i, j, LABELS.index(hit[0]) if hit else 0))
                i = j + 1
            cases.append((text, words, truth))

    for text in texts:
        spans = sorted_spans(pattern_spans(text), KINDS)
        for k, (kind, start, end, _) in enumerate(spans[:6]):
            left, right = text[max(0, start - 30) : start], text[end : end + 30]
            left, right = left[left.find(" ") + 1 :], right[: right.rfind(" ") + 1]
            if _HOT.search(left + right):
                left, right = "a ", " a"
            found = text[start:end]
            others = _spellings(found)
            for part, label in [(found, kind), *(others[(k + len(cases) + n) % len(others)] for n in range(3) if others)]:
                spot = [] if label == "other" else [(label, len(left), len(left) + len(part), True)]
                add(left + part + right, spot)
    for turn in range(PASSES):
        for text, words, truth in cases:
            model.learn(text, words, truth, 0.3 / (1 + turn))
    model.weights = {f: w for f, w in model.weights.items() if np.abs(w).max() > 0.01}
    return model


def find_personal_data(docs: DataFrame, text: Column) -> Column:
    """Spans of personal data in each text, by start. See ``spans.SPANS``.

    The sample for fitting holds at most ``SAMPLE`` texts of ``docs`` with a
    digit or ``@``, those with the smallest hashes.
    """
    some = docs.select("text").where(F.col("text").rlike("@[A-Za-z0-9]|[0-9] ?[0-9]{3}"))
    model = share(docs.sparkSession, fit(hashed_sample(some, SAMPLE)[None]))

    def finder():
        spans = model()

        def find(text: str) -> list[Span]:
            base, added = pattern_spans(text), []
            for words in stretches(text) if spans.weights else ():
                for i, j, y in spans.best(text, words):
                    if y:
                        start, end = words[i][0], words[j][1]
                        part = text[start:end]
                        start += len(part) - len(part.lstrip("\"'<["))
                        end -= len(part) - len(part.rstrip(".,;:!?\"'>]"))
                        # Fewer than seven digits are neither a phone nor a card number.
                        if start < end and (LABELS[y] == "email" or len(_digits(part)) >= (7 if LABELS[y] != "ip" else 4)):
                            added.append((LABELS[y], start, end, False))
            return sorted_spans(base + without_overlaps(added, base), KINDS)

        return find

    return spans_udf(text, finder)


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for each row of ``docs``; a missing or empty text has no spans. Other columns are not read."""
    return docs.select("doc_id", find_personal_data(docs, F.col("text")).alias("spans"))


def personal_data_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and hash of the pattern spans, and all spans as text."""
    spans = F.col("spans")
    return personal_data(table(spark, data_dir, "documents")).select(
        "doc_id", *[base_count(spans, k).alias(f"n_{k}") for k in KINDS], F.sha2(joined(base_spans(spans)), 256).alias("base_sha256"), joined(spans).alias("spans")
    )
