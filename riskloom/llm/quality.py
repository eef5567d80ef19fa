"""Quality rules for texts, with Spark functions only.

Fixed rules reject very short and very repetitive texts. The rest is judged by
the mean log-likelihood ratio of its single words and word pairs between two
multinomials over hashed n-grams: one of trusted texts, one of the whole
corpus. All texts are dealt into two halves, and each is judged by the trusted
texts of the other half. So every trusted text counts for the ratios, and every
one also shows, as an unseen text, which scores good texts reach.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import table, written
from riskloom.operators.joins import broadcast_if_small

GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
# Places that n-grams are hashed into, and so the characters in the table of ratios.
BUCKETS = 1 << 20
# Weight of the corpus shares in the shares of trusted texts, against the counted n-grams.
PRIOR = 0.1
# Ratio of an n-gram that no trusted text has, however often the corpus has it. Ratios above 0 have the same bound.
UNSEEN = math.log(PRIOR / (1 + PRIOR))
# Share of trusted texts that may fall below the threshold.
REJECTED = 0.001
# Digits of a score. They bound the number of different scores, which the threshold is taken from.
DIGITS = 4
# The table of ratios has one ASCII character for each bucket: STEP nats for each code above or below MIDDLE.
MIDDLE = 64
STEP = -UNSEEN / (MIDDLE - 1)
# Characters that one group joins into a part of the table.
RUN = 4096


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words(text: Column) -> Column:
    """Words between ASCII white space; none in a missing text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def _next(values: Column, ahead: int, count: Column) -> Column:
    return F.slice(values, 1 + ahead, F.greatest(count, F.lit(0)))


def repeated_words(hashes: Column) -> Column:
    """Words inside windows of five that occur twice or more in the text, from the hashes of its words."""

    def covered(windows: Column) -> Column:
        at = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        equal = let(at, lambda s: F.filter(
            F.transform(s, lambda x, k: F.when((x["w"] == F.get(s, k - 1)["w"]) | (x["w"] == F.get(s, k + 1)["w"]), x["i"])), lambda i: i.isNotNull()
        ))
        starts = F.array_sort(equal)
        return let(starts, lambda p: F.aggregate(
            F.transform(p, lambda i, k: F.least(F.coalesce(F.get(p, k + 1) - i, F.lit(WINDOW)), F.lit(WINDOW))), F.lit(0), lambda a, b: a + b
        ))

    def windows(h: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))
        return let(runs, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))

    return let(hashes, lambda h: F.when(F.size(h) > WINDOW, windows(h)).otherwise(0)).cast("long")


def ngrams(hashes: Column) -> Column:
    """Hashes of the single words and the pairs of neighbouring words."""
    return let(hashes, lambda h: F.concat(
        h, F.transform(F.slice(h, 2, F.greatest(F.size(h) - 1, F.lit(0))), lambda w, i: F.xxhash64(F.get(h, i), w)),
    ))


def _hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(F.lower(w)))


def _bucket(gram: Column) -> Column:
    return F.pmod(gram, F.lit(BUCKETS)).cast("int")


def _half() -> Column:
    """The half that a document belongs to, 0 or 1."""
    return F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)).cast("int")


def log_ratios(docs: DataFrame) -> DataFrame:
    """One row with the columns ``by_0`` and ``by_1``: the log of each bucket's share in the trusted texts of a half over its share in all texts.

    ``docs`` has ``text`` and ``trusted``: the half of a trusted text, null for
    any other. All rows are counted. Each column holds one character for each bucket.
    """
    grams = docs.select("trusted", F.explode(ngrams(_hashes(F.col("text")))).alias("gram"))
    own = [F.count_if(F.col("trusted") == h).alias(f"t{h}") for h in (0, 1)]
    counts = written(grams.groupBy(_bucket(F.col("gram")).alias("bucket")).agg(F.count("*").alias("n"), *own), "ngram_counts")
    sums = counts.agg(F.sum("n").alias("all_n"), F.sum("t0").alias("all_t0"), F.sum("t1").alias("all_t1"))

    def code(t: str) -> Column:
        # Trusted texts are expected to have the corpus shares; what was counted in them moves the shares away from these.
        ratio = F.log((F.col(t) / F.col(f"all_{t}") * F.col("all_n") / F.col("n") + PRIOR) / (1 + PRIOR))
        return F.when(F.col(t) > 0, F.round(F.least(ratio, F.lit(-UNSEEN)) / STEP) + MIDDLE).otherwise(1).cast("int")

    known = counts.where("t0 + t1 > 0").crossJoin(F.broadcast(sums)).select("bucket", code("t0").alias("by_0"), code("t1").alias("by_1"))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(known, "bucket", "left").fillna(1)

    def joined(at: str, part: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(F.col(at), part.alias("part")))), lambda x: x["part"]), "")

    tables = ("by_0", "by_1")
    runs = every.groupBy(F.floor(F.col("bucket") / RUN).alias("run")).agg(*[joined("bucket", F.char(t)).alias(t) for t in tables])
    return written(runs.agg(*[joined("run", F.col(t)).cast("binary").alias(t) for t in tables]), "ngram_ratios")


def mean_ratio(grams: Column) -> Column:
    """Mean ratio of the n-grams of a text, from the column ``ratios``; 0 without any."""
    code = lambda table, gram: F.ascii(F.substring(table, _bucket(gram) + 1, 1).cast("string"))
    total = lambda table, g: F.aggregate(g, F.lit(0).cast("long"), lambda total, x: total + code(table, x) - MIDDLE)
    # Bound by ``let``, the table is taken from its row once and not once for each n-gram.
    return let(F.col("ratios"), lambda table: let(grams, lambda g: total(table, g) * STEP / F.greatest(F.size(g), F.lit(1))))


def measured(docs: DataFrame) -> DataFrame:
    """The figures of the fixed rules, their verdict and the hashed n-grams for each row of ``docs``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select(
        "doc_id", F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(words(text), lambda found: F.struct(
            F.size(found).cast("long").alias("n_words"), F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
            repeated_words(F.transform(found, lambda w: F.xxhash64(w))).alias("n_repeat_words"),
            ngrams(F.transform(found, lambda w: F.xxhash64(F.lower(w)))).alias("grams"))).alias("w"),
    )
    failed = (F.col("w.n_words") < 10) | (100 * F.col("w.n_repeat_words") > 20 * F.col("w.n_words"))
    return rows.select("doc_id", "w.n_words", "w.word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words", failed.alias("base_failed"), "w.grams")


def quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rules and the verdict for each row of ``docs``.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; texts of good quality
    that aren't toxic are trusted. Those that pass the fixed rules give the
    threshold: the score that all but ``REJECTED`` of them reach. Without any,
    nothing is rejected by its score. A missing or empty text has no words and
    fails. Repeated rows stay and count as often as they occur. Other columns are not read.
    """
    good = labels.where("doc_id IS NOT NULL AND quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id").distinct()
    good = broadcast_if_small(written(good.withColumn("trusted", _half()), "trusted_ids"))
    ratios = log_ratios(docs.select("doc_id", "text").join(good, "doc_id", "left"))
    other = F.when(_half() == 0, ratios.select("by_1").scalar()).otherwise(ratios.select("by_0").scalar())
    rows = measured(docs).withColumn("ratios", other)
    rows = written(rows.withColumn("score", F.round(mean_ratio(F.col("grams")), DIGITS)).drop("grams", "ratios"), "text_scores")
    limit = rows.where("NOT base_failed").join(good, "doc_id", "left_semi").agg(F.expr(f"percentile_disc({REJECTED}) WITHIN GROUP (ORDER BY score)")).first()[0]
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= F.lit(-math.inf if limit is None else limit)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules and verdict of every document."""
    return quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
