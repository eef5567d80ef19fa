"""Model quality on scored rows: confusion counts, metrics, ROC AUC and average precision.

Inputs are frames with a ``score`` (probability of fraud) and a ``label``
(0/1) column, plus optional group columns. Metrics of the fraud class are
0 on an empty denominator; AUC is NULL when a group lacks either class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ordered import ordered_cumsum
from riskloom.sources.tables import latest_per_key


def _div0(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def latest_scores(score_log: DataFrame) -> DataFrame:
    """Per transaction, the latest non-null score (then the larger log id)."""
    scored = score_log.where(F.col("fraud_score").isNotNull())
    return latest_per_key(scored, "transaction_id", [F.col("scored_at").desc(), F.col("log_id").desc()])


def latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Per transaction, the latest verdict (then the larger verdict id)."""
    return latest_per_key(verdicts, "transaction_id", [F.col("decided_at").desc(), F.col("verdict_id").desc()])


def score_pairs(score_log: DataFrame, verdicts: DataFrame) -> DataFrame:
    """(transaction_id, score, label, model_version, scored_at) for scored transactions with a verdict."""
    s = latest_scores(score_log).select("transaction_id", F.col("fraud_score").alias("score"), "model_version", "scored_at")
    v = latest_verdicts(verdicts).select("transaction_id", F.col("verdict").alias("label"))
    return s.join(v, "transaction_id")


def confusion(pairs: DataFrame, threshold: float = 0.7, groups: Sequence[str] = ()) -> DataFrame:
    pred = F.col("score") > threshold
    pos = F.col("label") == 1
    aggs = [
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(pred & pos).alias("tp"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"),
        F.count_if(~pred & ~pos).alias("tn"),
    ]
    return pairs.groupBy(*groups).agg(*aggs) if groups else pairs.agg(*aggs)


def with_rates(c: DataFrame) -> DataFrame:
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    precision = _div0(tp, tp + fp)
    recall = _div0(tp, tp + fn)
    return (
        c.withColumn("accuracy", _div0(tp + tn, tp + fp + fn + tn))
        .withColumn("precision", precision)
        .withColumn("recall", recall)
        .withColumn("f1", _div0(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
        .withColumn("fpr", _div0(fp, fp + tn))
        .withColumn("fnr", _div0(fn, fn + tp))
    )


def roc_auc(pairs: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC per group, ties counting one half: ``*groups, positives, negatives, roc_auc``."""
    groups = list(groups)
    w = {"p": F.when(F.col("label") == 1, 1).otherwise(0).cast("long"), "n": F.when(F.col("label") == 0, 1).otherwise(0).cast("long")}
    cum = ordered_cumsum(pairs, "score", w, groups)
    below_n = F.col("cum_n") - F.col("at_n")
    agg = cum.groupBy(*groups).agg(
        F.sum("at_p").alias("positives"),
        F.sum("at_n").alias("negatives"),
        F.sum(F.col("at_p") * (below_n + 0.5 * F.col("at_n"))).alias("_num"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_num") / (F.col("positives") * F.col("negatives")))
    return agg.select(*groups, F.col("positives").cast("long"), F.col("negatives").cast("long"), auc.alias("roc_auc"))


def average_precision(pairs: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Area under precision-recall as average precision; tied scores enter together."""
    groups = list(groups)
    w = {"p": F.when(F.col("label") == 1, 1).otherwise(0).cast("long"), "n": F.when(F.col("label") == 0, 1).otherwise(0).cast("long")}
    cum = ordered_cumsum(pairs, "score", w, groups)
    tot = cum.groupBy(*groups).agg(F.sum("at_p").alias("P"), F.sum("at_n").alias("N"))
    j = cum.join(tot, groups, "inner") if groups else cum.crossJoin(tot)  # one-row side without groups
    tp = F.col("P") - (F.col("cum_p") - F.col("at_p"))
    fp = F.col("N") - (F.col("cum_n") - F.col("at_n"))
    term = (F.col("at_p") / F.col("P")) * (tp / (tp + fp))
    agg = j.groupBy(*groups).agg(F.first("P").alias("positives"), F.first("N").alias("negatives"), F.sum(term).alias("_ap"))
    return agg.select(
        *groups,
        (F.col("positives") + F.col("negatives")).cast("long").alias("pairs"),
        F.col("positives").cast("long").alias("positives"),
        F.when(F.col("positives") > 0, F.col("_ap")).alias("average_precision"),
    )


def classification_report(c: DataFrame) -> DataFrame:
    """Five rows: per class, accuracy, macro and weighted means (sklearn's layout)."""
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = _div0(tp, tp + fp), _div0(tp, tp + fn)
    p0, r0 = _div0(tn, tn + fn), _div0(tn, tn + fp)
    f1 = _div0(2 * p1 * r1, p1 + r1)
    f0 = _div0(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    acc = _div0(tp + tn, n)

    def w(a: Column, b: Column) -> Column:
        return _div0(a * s0 + b * s1, n)

    def row(label, prec, rec, f, support):
        return F.struct(
            F.lit(label).alias("label"),
            prec.alias("precision"),
            rec.alias("recall"),
            f.alias("f1"),
            support.cast("long").alias("support"),
        )

    rows = [
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", acc, acc, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", w(p0, p1), w(r0, r1), w(f0, f1), n),
    ]
    return c.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
