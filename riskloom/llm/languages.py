"""Language of texts by character models with interpolated Kneser-Ney smoothing.

Texts are read as lower-case letters with one space between words. Each
language has a model of ``ORDER`` characters. All models share one sorted array
of hashed character runs for each order; beside it lie the probability that
ends the run and the weight that leads to the next lower order, by language. A
text gets the language with the lowest mean cross-entropy. It is rejected when
its cross-entropy lies far above what nearly all learning texts of that language
show at its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import share, table, written
from riskloom.operators.quantiles import exact_quantiles

ORDER = 4
UNKNOWN = "und"
# Characters that are worked on in one go.
STEP = 250_000
# A text is rejected beyond MARGIN times the deviation that all but one in USUAL learning texts of a language stay within.
USUAL, MARGIN, STEADY = 400, 2.0, 200
_PRIME = np.uint64(0x9E3779B97F4A7C15)
# A character takes 16 bits of a run. All letters that need more count as one.
_BITS, _SPACE, _RARE = 16, 32, 0xFFFF


def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space."""
    table = np.full(0x110000, _SPACE, np.uint16)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            low = c.lower()
            table[code] = min(ord(low) if len(low) == 1 else code, _RARE)
    return table


def _codes(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts in one array, and where each text starts, with the end of the last.

    ``ORDER - 1`` spaces stand before each text and one after it; within it, one between words.
    """
    pad = " " * (ORDER - 1)
    raw = np.frombuffer("".join([f"{pad}{t} " for t in texts]).encode("utf-32-le", "replace"), np.uint32)
    codes = letters[raw]
    starts = np.cumsum([0] + [len(t) + ORDER for t in texts])
    keep = np.append(True, (codes[1:] != _SPACE) | (codes[:-1] != _SPACE))[: len(codes)]
    for k in range(ORDER - 1):
        keep[starts[:-1] + k] = True
    return codes[keep], np.append(0, np.cumsum(keep))[starts]


def _slices(texts: list[str | None]) -> Iterator[list[str]]:
    """The texts in parts of at most ``STEP`` characters; a longer text is a part of its own. A missing text counts as empty."""
    part: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if part and size + len(text) > STEP:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text) + ORDER
    if part:
        yield part


def _counted(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``ORDER`` characters within the texts, and how often each occurs."""
    found, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part in _slices(texts):
        codes, starts = _codes(part, letters)
        inside = np.ones(len(codes), bool)
        for k in range(1, ORDER):
            inside[starts[1:] - k] = False
        for at in range(0, len(codes) - ORDER + 1, STEP):
            runs = _runs(codes[at : at + STEP + ORDER - 1])
            one, n = np.unique(runs[inside[at : at + len(runs)]], return_counts=True)
            found.append(one)
            counts.append(n)
    runs, place = np.unique(np.concatenate(found), return_inverse=True)
    return runs, np.bincount(place, np.concatenate(counts), len(runs)).astype(np.int64)


def _runs(codes: np.ndarray) -> np.ndarray:
    """The ``ORDER`` characters from each position on, the first in the highest bits."""
    n = max(0, len(codes) - ORDER + 1)
    out = np.zeros(n, np.uint64)
    for k in range(ORDER):
        out = out << np.uint64(_BITS) | codes[k : n + k]
    return out


@dataclass
class LanguageModels:
    """Sorted hashes of runs by order, with log probabilities and log back-off weights by language.

    ``places`` says where the hashes with given leading bits begin. The last
    hash of each order is the largest number and stands for no run.
    """

    names: list[str]
    hashes: list[np.ndarray]
    places: list[np.ndarray]
    chances: list[np.ndarray]
    backoffs: list[np.ndarray]
    floor: np.ndarray
    mean: np.ndarray
    limit: np.ndarray

    def find(self, order: int, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each run of ``order`` characters belongs among the hashes, and whether it is there."""
        hashes, places, h = self.hashes[order], self.places[order], runs * _PRIME
        at = places[h >> np.uint64(65 - len(places).bit_length())]
        left = np.flatnonzero(hashes[at] < h)
        while len(left):
            at[left] += 1
            left = left[hashes[at[left]] < h[left]]
        return at, hashes[at] == h

    def losses(self, codes: np.ndarray) -> np.ndarray:
        """Cross-entropy in nats of each character after the first ones, by language."""
        runs = _runs(codes)
        at, hit = self.find(ORDER, runs)
        out = -self.chances[ORDER][at]
        left = np.flatnonzero(~hit)
        out[left], runs = 0, runs[left]
        for order in range(ORDER - 1, 0, -1):
            at, hit = self.find(order, runs >> np.uint64(_BITS))
            out[left[hit]] -= self.backoffs[order][at[hit]]
            runs &= np.uint64((1 << _BITS * order) - 1)
            at, hit = self.find(order, runs)
            out[left[hit]] -= self.chances[order][at[hit]]
            left, runs = left[~hit], runs[~hit]
        out[left] -= self.floor
        return out

    def read(self, texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mean cross-entropy of each text by language, and its number of letters."""
        codes, starts = _codes(texts, letters)
        first, last = starts[:-1], np.maximum(starts[1:] - ORDER + 1, starts[:-1])
        marks = np.sort(np.concatenate([first, last]))
        # Losses of all characters before each mark, summed up in steps.
        totals, so_far = np.zeros((len(marks), len(self.names))), np.zeros(len(self.names))
        for at in range(0, len(codes) - ORDER + 1, STEP):
            sums = np.cumsum(self.losses(codes[at : at + STEP + ORDER - 1]), axis=0, dtype=np.float64) + so_far
            here = slice(*np.searchsorted(marks, [at + 1, at + len(sums) + 1]))
            totals[here] = sums[marks[here] - at - 1]
            so_far = sums[-1]
            totals[here.stop :] = so_far
        own = totals[np.searchsorted(marks, last)] - totals[np.searchsorted(marks, first)]
        n = np.append(0, np.cumsum(codes != _SPACE, dtype=np.int32))
        return own / np.maximum(last - first, 1)[:, None], n[starts[1:]] - n[first]

    def excess(self, loss: np.ndarray, n: np.ndarray, lang: np.ndarray | int) -> np.ndarray:
        """How far a cross-entropy lies above the usual one of its language, in steps that shrink with the text up to ``STEADY`` letters."""
        return (loss - self.mean[lang]) * np.sqrt(np.clip(n, 1, STEADY))


def _kneser_ney(grams: np.ndarray, counts: np.ndarray) -> list[dict[str, np.ndarray]]:
    """Interpolated probabilities of one language from its runs of ``ORDER`` characters.

    ``grams`` has a row of characters for each run. Lower orders count in how
    many different ways a run is preceded, as the method asks.
    """
    levels: list[dict[str, np.ndarray]] = [{}] * (ORDER + 1)
    for order in range(ORDER, 0, -1):
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        cut = once / (once + 2 * twice) if once and twice else 0.5
        _, group = np.unique(_rows(grams[:, :-1]), return_inverse=True)
        total, kinds = np.bincount(group, counts), np.bincount(group)
        levels[order] = {"hash": _rows(grams), "own": np.maximum(counts - cut, 0) / total[group], "rest": (cut * kinds / total)[group], "head": _rows(grams[:, :-1]), "tail": _rows(grams[:, 1:])}
        if order > 1:
            tails, first, back = np.unique(levels[order]["tail"], return_index=True, return_inverse=True)
            grams, counts = grams[first, 1:], np.bincount(back)
    chance = (levels[1]["own"] + levels[1]["rest"] / (len(grams) + 1)).astype(np.float64)
    levels[1]["chance"] = chance
    for order in range(2, ORDER + 1):
        below, level = levels[order - 1], levels[order]
        by = np.argsort(below["hash"])
        level["chance"] = level["own"] + level["rest"] * below["chance"][by][np.searchsorted(below["hash"][by], level["tail"])]
    levels[0] = {"floor": levels[1]["rest"][:1] / (len(grams) + 1)}
    return levels


def _rows(grams: np.ndarray) -> np.ndarray:
    """Hash of the characters in each row."""
    runs = np.zeros(len(grams), np.uint64)
    for k in range(grams.shape[1]):
        runs = runs << np.uint64(_BITS) | grams[:, k]
    return runs * _PRIME


def _places(hashes: np.ndarray) -> np.ndarray:
    """Where the hashes with given leading bits begin, with about two such places for each hash."""
    bits = len(hashes).bit_length() + 1
    return np.searchsorted(hashes, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)).astype(np.int32)


def _shared(names: list[str], fitted: list[list[dict[str, np.ndarray]]]) -> LanguageModels:
    """One sorted array of runs for all languages; what a language lacks comes from its lower orders."""
    floor = np.array([np.log(levels[0]["floor"][0]) for levels in fitted])
    none = np.zeros(0, np.uint64)
    out = LanguageModels(names, [none], [none], [np.zeros((0, len(names)))], [np.zeros((0, len(names)))], floor, floor * 0, floor * 0)
    for order in range(1, ORDER + 1):
        every, first = np.unique(np.concatenate([f[order]["hash"] for f in fitted]), return_index=True)
        tails = np.concatenate([f[order]["tail"] for f in fitted])[first]
        heads = np.concatenate([f[order]["head"] for f in fitted])[first]
        chance = np.zeros((len(every), len(names)))
        for k, levels in enumerate(fitted):
            if order == 1:
                chance[:, k] = floor[k]
            else:
                head, tail = (np.searchsorted(out.hashes[order - 1], h) for h in (heads, tails))
                # A run that only starts texts has no weight.
                known = out.hashes[order - 1][head] == heads
                chance[:, k] = np.where(known, out.backoffs[order - 1][head, k], 0) + out.chances[order - 1][tail, k]
            chance[np.searchsorted(every, levels[order]["hash"]), k] = np.log(levels[order]["chance"])
        weight = np.zeros((len(every), len(names)))
        if order < ORDER:
            for k, levels in enumerate(fitted):
                above = levels[order + 1]
                head, one = np.unique(above["head"], return_index=True)
                at = np.minimum(np.searchsorted(every, head), len(every) - 1)
                ok = every[at] == head
                weight[at[ok], k] = np.log(above["rest"][one][ok])
        last = np.zeros((1, len(names)))
        out.hashes.append(np.append(every, np.uint64(2**64 - 1)))
        out.places.append(_places(every))
        out.chances.append(np.concatenate([chance, last]).astype(np.float32))
        out.backoffs.append(np.concatenate([weight, last]).astype(np.float32))
    return out


def learn(texts: DataFrame) -> LanguageModels | None:
    """Models from ``text`` and ``lang``; None without a labelled text that has letters.

    Character runs are counted over all rows, and a model holds all of its
    language, however rare. Its size follows the number of different runs.
    """
    spark = texts.sparkSession
    own = _letters()
    letters = share(spark, own)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for lang, part in rows.groupby("lang"):
                found, n = _counted(list(part.text), letters())
                yield pd.DataFrame({"lang": lang, "run": found.view(np.int64), "n": n})

    blank = int(_runs(np.full(ORDER, _SPACE, np.uint16))[0])
    labelled = texts.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    runs = labelled.mapInPandas(count, "lang string, run long, n long")
    runs = runs.groupBy("lang", "run").agg(F.sum("n").alias("n")).where(F.col("run") != blank)
    runs = written(runs, "character_runs")
    names = [r.lang for r in runs.select("lang").distinct().orderBy("lang").collect()]
    if not names:
        return None
    fitted = []
    for name in names:
        every = runs.where(F.col("lang") == name).select("run", "n").orderBy("run").toPandas()
        grams = np.ascontiguousarray(every.run, np.int64).view(np.uint64)[:, None] >> np.arange(_BITS * (ORDER - 1), -1, -_BITS, dtype=np.int64).astype(np.uint64)
        fitted.append(_kneser_ney(grams & np.uint64(_RARE), every.n.to_numpy()))
    models = _shared(names, fitted)
    _set_limits(models, labelled)
    return models


def _set_limits(models: LanguageModels, labelled: DataFrame) -> None:
    """The usual cross-entropy of each language and the limit for rejection, from all texts with letters."""
    shared = share(labelled.sparkSession, (models, _letters()))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models, letters = shared()
        place = {name: k for k, name in enumerate(models.names)}
        for rows in batches:
            # A language without a character run has no text with letters.
            rows = rows[rows.lang.isin(place)]
            at = 0
            for part in _slices(list(rows.text)):
                lang = rows.lang.iloc[at : at + len(part)].map(place).to_numpy(int)
                loss, n = models.read(part, letters)
                found = pd.DataFrame({"k": lang, "loss": loss[np.arange(len(part)), lang], "n": n})
                yield found[found.n > 0]
                at += len(part)

    losses = written(labelled.mapInPandas(read, "k int, loss double, n int"), "language_losses")
    for r in exact_quantiles(losses, "loss", [0.5], ["k"]).collect():  # one row per language
        models.mean[r.k] = r.value
    usual = F.element_at(F.lit(models.mean.tolist()), F.col("k") + 1)
    excess = (F.col("loss") - usual) * F.sqrt(F.least(F.col("n"), F.lit(STEADY)))
    rows = exact_quantiles(losses.select("k", excess.alias("excess")), "excess", [1 - 1 / USUAL], ["k"]).collect()
    models.limit[:] = MARGIN * max([1.0, *(r.value for r in rows)])


def detect(spark: SparkSession, models: LanguageModels | None, text: Column) -> Column:
    """``lang, score, rejected`` of each text.

    ``score`` is the share of the best language when each gets the inverse of
    its perplexity. A text without letters, or any text without models, is
    ``und`` with score 0 and rejected.
    """
    shared = share(spark, (models, _letters()))

    @F.pandas_udf("lang string, score double, rejected boolean")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        models, letters = shared()
        for texts in batches:
            parts = []
            for part in _slices(texts):
                if models is None:
                    parts.append(pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "rejected": True}, index=range(len(part))))
                    continue
                loss, n = models.read(part, letters)
                best = loss.argmin(axis=1)
                low = loss[np.arange(len(best)), best]
                score = 1 / np.exp(low[:, None] - loss).sum(axis=1)
                far = models.excess(low, n, best) > models.limit[best]
                parts.append(pd.DataFrame({"lang": np.where(n > 0, np.array(models.names, object)[best], UNKNOWN), "score": np.where(n > 0, score, 0.0), "rejected": far | (n == 0)}))
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"lang": pd.Series(dtype=object), "score": pd.Series(dtype=float), "rejected": pd.Series(dtype=bool)})

    return run(text)


def held_out() -> Column:
    """Whether a document is kept from learning: a fifth of them, by the checksum of ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def with_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language is recognised, with all their columns. Models learn from all rows with a ``lang``."""
    models = learn(docs.select("text", "lang"))
    return docs.where(~detect(docs.sparkSession, models, F.col("text"))["rejected"])


def document_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, rejected`` for each row of ``docs``.

    Models learn from ``text`` and ``lang`` of the rows that aren't held out;
    a row without ``doc_id`` is. Nothing but the text decides a prediction.
    """
    models = learn(docs.where(~held_out()).select("text", "lang"))
    found = detect(docs.sparkSession, models, F.col("text"))
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("r")).select("doc_id", "held_out", F.col("r.lang").alias("lang_pred"), "r.score", "r.rejected")


def documents_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return document_languages(table(spark, data_dir, "documents"))
