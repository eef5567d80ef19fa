"""Scoring-log, evaluation and monitoring queries.

The live model's quality is measured on pairs: each transaction's latest
non-null score with its latest verdict. Drift compares a baseline period of
transactions with a current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import decision, hour_of_day, label_key, risk_level
from riskloom.operators import evaluation as EV
from riskloom.operators.ordered import js_divergence, ks_statistic
from riskloom.operators.quantiles import exact_quantiles
from riskloom.plans.common import PAIRS_SQL, TXNS_SQL, txns
from riskloom.session import checkpoint_dir, job_root
from riskloom.sources import sinks
from riskloom.sources.tables import latest_per_key, load

TARGETS = {"recall": 0.9, "precision": 0.7, "f1": 0.8, "roc_auc": 0.9, "fpr": 0.1}
BASELINE = ("2024-01-01 00:00:00", "2024-07-01 00:00:00")
CURRENT = ("2024-10-01 00:00:00", "2025-01-01 00:00:00")


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.score_pairs(load(spark, data_dir, "score_log"), load(spark, data_dir, "verdicts"))


def risk_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    log = load(spark, data_dir, "score_log")
    return log.select(
        "log_id", "transaction_id", "fraud_score", risk_level("fraud_score").alias("risk_level"), decision("fraud_score").alias("decision")
    )


RISK_DECISIONS_SQL = """SELECT log_id, transaction_id, fraud_score,
       CASE WHEN fraud_score IS NULL THEN NULL WHEN fraud_score > 0.8 THEN 'High' WHEN fraud_score > 0.5 THEN 'Medium'
            ELSE 'Low' END AS risk_level,
       CASE WHEN fraud_score IS NULL THEN NULL WHEN fraud_score > 0.7 THEN 1 ELSE 0 END AS decision
FROM score_log"""


def alert_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    log = load(spark, data_dir, "score_log")
    c = log.agg(F.count(F.lit(1)).alias("total_scored"), F.count_if(F.col("fraud_score") > 0.8).alias("high_alerts"))
    return c.select(
        "total_scored",
        "high_alerts",
        F.coalesce(F.bround(100.0 * F.col("high_alerts") / F.col("total_scored"), 2), F.lit(0.0)).alias("high_pct"),
    )


ALERT_OVERVIEW_SQL = """SELECT count(*) AS total_scored, count(*) FILTER (WHERE fraud_score > 0.8) AS high_alerts,
       coalesce(round_even(100.0 * count(*) FILTER (WHERE fraud_score > 0.8) / nullif(count(*), 0), 2), 0) AS high_pct
FROM score_log"""


def score_distribution(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    log = load(spark, data_dir, "score_log").where(F.col("fraud_score").isNotNull())
    b = F.least(F.greatest(F.floor(F.col("fraud_score") * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    counts = log.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spine = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return spine.join(counts, "bin", "left").select(
        "bin",
        (F.col("bin") / bins).alias("lower"),
        ((F.col("bin") + 1) / bins).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


SCORE_DISTRIBUTION_SQL = """WITH c AS (
  SELECT least(greatest(floor(fraud_score * 50), 0), 49)::INT AS bin, count(*) AS count
  FROM score_log WHERE fraud_score IS NOT NULL GROUP BY 1
)
SELECT s.bin::INT AS bin, s.bin / 50 AS lower, (s.bin + 1) / 50 AS upper, coalesce(c.count, 0) AS count
FROM range(0, 50) s(bin) LEFT JOIN c ON c.bin = s.bin"""


def high_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-risk rows ranked by score; the ranking is a global sort, range-partitioned by Spark."""
    log = load(spark, data_dir, "score_log").where(F.col("fraud_score") > 0.8)
    order = [F.col("fraud_score").desc(), F.col("scored_at").asc(), F.col("log_id").asc()]
    ranked = log.orderBy(*order).select(
        "log_id", "scored_at", "customer_id", "transaction_amount", "fraud_score"
    ).withColumn("_mid", F.monotonically_increasing_id())
    # Position = rows in earlier sort partitions plus place inside the partition.
    ranked = ranked.withColumn("_pid", F.shiftright("_mid", 33)).withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    checkpoint_dir(spark)
    ranked = ranked.checkpoint()
    sizes = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offs = sizes.select(
        "_pid", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    return ranked.join(F.broadcast(offs), "_pid").select(
        (F.col("_off") + F.col("_pos") + 1).cast("long").alias("position"),
        "log_id",
        "scored_at",
        "customer_id",
        "transaction_amount",
        "fraud_score",
        F.lit("High").alias("risk_level"),
    )


HIGH_RISK_ALERTS_SQL = """SELECT row_number() OVER (ORDER BY fraud_score DESC, scored_at, log_id) AS position, log_id,
       timezone('UTC', scored_at) AS scored_at, customer_id, transaction_amount, fraud_score, 'High' AS risk_level
FROM score_log WHERE fraud_score > 0.8"""


def risk_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    s = EV.latest_scores(load(spark, data_dir, "score_log")).select("transaction_id", "fraud_score")
    t = txns(spark, data_dir).select("transaction_id", label_key("location").alias("place"), "geo")
    j = s.join(t, "transaction_id").withColumn("risk_level", risk_level("fraud_score"))
    centre = j.groupBy("place").agg(F.avg("geo.lat").alias("lat"), F.avg("geo.lon").alias("lon"))
    counts = j.groupBy("place", "risk_level").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(centre, counts["place"].eqNullSafe(centre["place"])).select(
        counts["place"], "risk_level", "rows", "lat", "lon"
    )


RISK_BY_LOCATION_SQL = f"""WITH {TXNS_SQL}, s AS (
  SELECT * FROM score_log WHERE fraud_score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY scored_at DESC, log_id DESC) = 1
), j AS (
  SELECT lower(trim(t.location)) AS place, t.geo,
         CASE WHEN fraud_score > 0.8 THEN 'High' WHEN fraud_score > 0.5 THEN 'Medium' ELSE 'Low' END AS risk_level
  FROM s JOIN t USING (transaction_id)
), c AS (SELECT place, avg(geo.lat) AS lat, avg(geo.lon) AS lon FROM j GROUP BY place)
SELECT j.place, risk_level, count(*) AS rows, any_value(c.lat) AS lat, any_value(c.lon) AS lon
FROM j JOIN c ON j.place IS NOT DISTINCT FROM c.place GROUP BY j.place, risk_level"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.confusion(_pairs(spark, data_dir), 0.7).select("tp", "fp", "fn", "tn")


CONFUSION_MATRIX_SQL = f"""WITH {PAIRS_SQL}
SELECT count(*) FILTER (WHERE score > 0.7 AND label = 1) AS tp, count(*) FILTER (WHERE score > 0.7 AND label = 0) AS fp,
       count(*) FILTER (WHERE score <= 0.7 AND label = 1) AS fn, count(*) FILTER (WHERE score <= 0.7 AND label = 0) AS tn
FROM p"""


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    m = EV.with_rates(EV.confusion(_pairs(spark, data_dir), 0.7, ["model_version"]))
    return m.select("model_version", "pairs", "accuracy", "precision", "recall", "f1")


BINARY_METRICS_SQL = f"""WITH {PAIRS_SQL}, c AS (
  SELECT model_version, count(*) AS pairs, count(*) FILTER (WHERE score > 0.7 AND label = 1) AS tp,
         count(*) FILTER (WHERE score > 0.7 AND label = 0) AS fp, count(*) FILTER (WHERE score <= 0.7 AND label = 1) AS fn,
         count(*) FILTER (WHERE score <= 0.7 AND label = 0) AS tn
  FROM p GROUP BY 1
), m AS (
  SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall FROM c
)
SELECT model_version, pairs, (tp + tn) / pairs AS accuracy, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
FROM m"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pairs(spark, data_dir)
    overall = EV.roc_auc(p).select(F.lit(None).cast("string").alias("model_version"), "positives", "negatives", "roc_auc")
    per = EV.roc_auc(p, ["model_version"])
    return overall.unionByName(per)


ROC_AUC_SQL = f"""WITH {PAIRS_SQL}, g AS (
  SELECT NULL::VARCHAR AS model_version, score, label FROM p UNION ALL SELECT model_version, score, label FROM p
), a AS (
  SELECT x.model_version, x.score AS sx, y.score AS sy FROM g x JOIN g y
    ON x.model_version IS NOT DISTINCT FROM y.model_version AND x.label = 1 AND y.label = 0
), n AS (
  SELECT model_version, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives
  FROM g GROUP BY 1
)
SELECT n.model_version, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN
         (SELECT sum(CASE WHEN sx > sy THEN 1.0 WHEN sx = sy THEN 0.5 ELSE 0 END) FROM a
          WHERE a.model_version IS NOT DISTINCT FROM n.model_version) / (positives * negatives) END AS roc_auc
FROM n"""


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.average_precision(_pairs(spark, data_dir))


PR_AUC_SQL = f"""WITH {PAIRS_SQL}, d AS (
  SELECT score, count(*) FILTER (WHERE label = 1) AS pt, count(*) FILTER (WHERE label = 0) AS nt FROM p GROUP BY score
), c AS (
  SELECT *, sum(pt) OVER (ORDER BY score DESC) AS tp, sum(nt) OVER (ORDER BY score DESC) AS fp,
         sum(pt) OVER () AS pos, sum(pt + nt) OVER () AS n
  FROM d
)
SELECT (SELECT count(*) FROM p) AS pairs, (SELECT count(*) FILTER (WHERE label = 1) FROM p) AS positives,
       CASE WHEN max(pos) > 0 THEN sum(pt / pos * tp / (tp + fp)) END AS average_precision
FROM c"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.classification_report(EV.confusion(_pairs(spark, data_dir), 0.7))


CLASSIFICATION_REPORT_SQL = f"""WITH {PAIRS_SQL}, c AS (
  SELECT count(*) FILTER (WHERE score > 0.7 AND label = 1) AS tp, count(*) FILTER (WHERE score > 0.7 AND label = 0) AS fp,
         count(*) FILTER (WHERE score <= 0.7 AND label = 1) AS fn, count(*) FILTER (WHERE score <= 0.7 AND label = 0) AS tn
  FROM p
), m AS (
  SELECT *, tp + fp + fn + tn AS n, tp + fn AS s1, tn + fp AS s0,
         coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
         coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0
  FROM c
), f AS (
  SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0,
         coalesce((tp + tn) / nullif(n, 0), 0) AS acc
  FROM m
)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0), coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0),
                 coalesce((f0 * s0 + f1 * s1) / nullif(n, 0), 0), n FROM f"""


def attach_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every log row from the latest verdict of its transaction.

    The labelled log is published as the newest version of its stored table;
    a rerun over the same input leaves its rows as they are.
    """
    log = load(spark, data_dir, "score_log")
    v = EV.latest_verdicts(load(spark, data_dir, "verdicts")).select(
        "transaction_id", F.col("verdict").alias("label"), F.col("source").alias("label_source"), F.col("decided_at").alias("labelled_at")
    )
    labelled = log.join(v, "transaction_id", "left").select(
        "log_id", "transaction_id", "fraud_score", "scored_at", "label", "label_source", "labelled_at"
    )
    return sinks.publish_snapshot(spark, labelled, job_root(spark, "labelled_score_log"), sinks.new_version())


ATTACH_VERDICTS_SQL = """WITH v AS (
  SELECT * FROM verdicts QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY decided_at DESC, verdict_id DESC) = 1
)
SELECT l.log_id, l.transaction_id, l.fraud_score, timezone('UTC', l.scored_at) AS scored_at, v.verdict AS label,
       v.source AS label_source, timezone('UTC', v.decided_at) AS labelled_at
FROM score_log l LEFT JOIN v USING (transaction_id)"""


def upsert_labels(history: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Replace stored labels by the latest verdict of the same transaction; new ids are not added."""
    v = EV.latest_verdicts(verdicts).select("transaction_id", F.col("verdict").alias("_v"))
    j = history.join(v, "transaction_id", "left")
    return j.withColumn("label_source", F.when(F.col("_v").isNotNull(), "verdict").otherwise("original")).withColumn(
        "is_fraud", F.coalesce(F.col("_v"), F.col("is_fraud"))
    ).drop("_v")


def append_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with the latest verdicts merged in, published as the newest version of the training table."""
    cols = ["transaction_id", "customer_id", "timestamp", "amount", "merchant_category", "merchant_id", "device_id", "location", "is_fraud"]
    hist = txns(spark, data_dir).select(*cols)
    merged = upsert_labels(hist, load(spark, data_dir, "verdicts")).select(*cols, "label_source")
    return sinks.publish_snapshot(spark, merged, job_root(spark, "training_data"), sinks.new_version())


APPEND_TRAINING_DATA_SQL = f"""WITH {TXNS_SQL}, v AS (
  SELECT * FROM verdicts QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY decided_at DESC, verdict_id DESC) = 1
)
SELECT t.transaction_id, t.customer_id, t."timestamp", t.amount, t.merchant_category, t.merchant_id, t.device_id, t.location,
       coalesce(v.verdict, t.is_fraud) AS is_fraud, CASE WHEN v.verdict IS NOT NULL THEN 'verdict' ELSE 'original' END AS label_source
FROM t LEFT JOIN v USING (transaction_id)"""


def weekly_performance(pairs: DataFrame, threshold: float = 0.7) -> DataFrame:
    wk = pairs.withColumn("week_start", F.to_date(F.date_trunc("week", "scored_at")))
    rates = EV.with_rates(EV.confusion(wk, threshold, ["week_start"]))
    auc = EV.roc_auc(wk, ["week_start"]).select("week_start", "roc_auc")
    m = rates.join(auc, "week_start", "left")
    meets = (
        (F.col("recall") >= TARGETS["recall"])
        & (F.col("precision") >= TARGETS["precision"])
        & (F.col("f1") >= TARGETS["f1"])
        & F.coalesce(F.col("roc_auc") >= TARGETS["roc_auc"], F.lit(False))
        & (F.col("fpr") <= TARGETS["fpr"])
    )
    return m.select(
        "week_start", "pairs", "tp", "fp", "fn", "tn", "precision", "recall", "f1", "fpr", "fnr", "roc_auc", meets.alias("meets_targets")
    )


def monitor_model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly quality against the targets; each week's metrics are appended as JSON lines to the metrics log."""
    weeks = weekly_performance(_pairs(spark, data_dir)).persist()
    sinks.append_json_lines(weeks.withColumn("logged_at", F.current_timestamp()), f"{job_root(spark, 'metrics_log')}/weekly")
    return weeks


MONITOR_MODEL_PERFORMANCE_SQL = f"""WITH {PAIRS_SQL}, w AS (SELECT *, date_trunc('week', scored_at)::DATE AS week_start FROM p),
c AS (
  SELECT week_start, count(*) AS pairs, count(*) FILTER (WHERE score > 0.7 AND label = 1) AS tp,
         count(*) FILTER (WHERE score > 0.7 AND label = 0) AS fp, count(*) FILTER (WHERE score <= 0.7 AND label = 1) AS fn,
         count(*) FILTER (WHERE score <= 0.7 AND label = 0) AS tn
  FROM w GROUP BY 1
), a AS (
  SELECT x.week_start, sum(CASE WHEN x.score > y.score THEN 1.0 WHEN x.score = y.score THEN 0.5 ELSE 0 END) AS s
  FROM w x JOIN w y ON x.week_start = y.week_start AND x.label = 1 AND y.label = 0 GROUP BY 1
), m AS (
  SELECT c.*, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
         coalesce(fp / nullif(fp + tn, 0), 0) AS fpr, coalesce(fn / nullif(fn + tp, 0), 0) AS fnr,
         CASE WHEN tp + fn > 0 AND fp + tn > 0 THEN a.s / ((tp + fn) * (fp + tn)) END AS roc_auc
  FROM c LEFT JOIN a USING (week_start)
), f AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM m)
SELECT week_start, pairs, tp, fp, fn, tn, precision, recall, f1, fpr, fnr, roc_auc,
       recall >= 0.9 AND precision >= 0.7 AND f1 >= 0.8 AND coalesce(roc_auc >= 0.9, false) AND fpr <= 0.1 AS meets_targets
FROM f"""


def _between(df: DataFrame, lo: str, hi: str) -> DataFrame:
    return df.where((F.col("timestamp") >= F.to_timestamp(F.lit(lo))) & (F.col("timestamp") < F.to_timestamp(F.lit(hi))))


def drift_report(spark: SparkSession, data_dir: str, limit: float = 0.1) -> DataFrame:
    t = txns(spark, data_dir).withColumn("hour_of_day", hour_of_day("timestamp"))
    base, cur = _between(t, *BASELINE), _between(t, *CURRENT)
    parts = []
    for c in ("amount", "hour_of_day"):
        parts.append(ks_statistic(base, cur, c).select(F.lit(c).alias("column_name"), F.lit("ks").alias("test"), "*"))
    for c in ("merchant_category", "channel", "location"):
        parts.append(js_divergence(base, cur, label_key(c)).select(F.lit(c).alias("column_name"), F.lit("js").alias("test"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "column_name",
        "test",
        "statistic",
        F.col("baseline_rows").cast("long"),
        F.col("current_rows").cast("long"),
        (F.col("statistic") > limit).alias("drifted"),
    )


def _ks_sql(col: str) -> str:
    return f"""SELECT '{col}' AS column_name, 'ks' AS test,
       (SELECT max(abs((SELECT count(*) FROM b WHERE b.{col} <= x.v) / (SELECT count({col}) FROM b)
                     - (SELECT count(*) FROM c WHERE c.{col} <= x.v) / (SELECT count({col}) FROM c)))
        FROM (SELECT {col} AS v FROM b UNION SELECT {col} FROM c) x WHERE v IS NOT NULL) AS statistic,
       (SELECT count({col}) FROM b) AS baseline_rows, (SELECT count({col}) FROM c) AS current_rows"""


def _js_sql(col: str) -> str:
    return f"""SELECT '{col}' AS column_name, 'js' AS test,
       (SELECT sum(CASE WHEN pb > 0 THEN 0.5 * pb * log2(pb / ((pb + pc) / 2)) ELSE 0 END
                 + CASE WHEN pc > 0 THEN 0.5 * pc * log2(pc / ((pb + pc) / 2)) ELSE 0 END)
        FROM (SELECT coalesce(x.n, 0) / (SELECT count(*) FROM b) AS pb, coalesce(y.n, 0) / (SELECT count(*) FROM c) AS pc
              FROM (SELECT lower(trim({col})) AS v, count(*) AS n FROM b GROUP BY 1) x
              FULL JOIN (SELECT lower(trim({col})) AS v, count(*) AS n FROM c GROUP BY 1) y ON x.v IS NOT DISTINCT FROM y.v)) AS statistic,
       (SELECT count(*) FROM b) AS baseline_rows, (SELECT count(*) FROM c) AS current_rows"""


DRIFT_REPORT_SQL = f"""WITH {TXNS_SQL},
b AS (SELECT *, hour("timestamp") AS hour_of_day FROM t WHERE "timestamp" >= TIMESTAMP '2024-01-01' AND "timestamp" < TIMESTAMP '2024-07-01'),
c AS (SELECT *, hour("timestamp") AS hour_of_day FROM t WHERE "timestamp" >= TIMESTAMP '2024-10-01' AND "timestamp" < TIMESTAMP '2025-01-01'),
r AS ({_ks_sql('amount')} UNION ALL {_ks_sql('hour_of_day')} UNION ALL {_js_sql('merchant_category')}
      UNION ALL {_js_sql('channel')} UNION ALL {_js_sql('location')})
SELECT *, statistic > 0.1 AS drifted FROM r"""


def retrain_trigger(spark: SparkSession, data_dir: str, limit: float = 0.1) -> DataFrame:
    """Weeks where drift or quality calls for retraining, with the reasons in a fixed order."""
    perf = weekly_performance(_pairs(spark, data_dir))
    t = txns(spark, data_dir).withColumn("week_start", F.to_date(F.date_trunc("week", "timestamp")))
    base = _between(t, *BASELINE)
    weeks = perf.select("week_start")
    cur = t.join(weeks, "week_start", "left_semi")
    ks = ks_statistic(base, cur, "amount", ["week_start"]).select("week_start", F.col("statistic").alias("amount_ks"))
    js = js_divergence(base, cur, label_key("channel"), ["week_start"]).select("week_start", F.col("statistic").alias("channel_js"))
    j = perf.join(ks, "week_start", "left").join(js, "week_start", "left")
    reasons = F.array(
        F.when(F.col("amount_ks") > limit, F.lit("amount_drift")),
        F.when(F.col("channel_js") > limit, F.lit("channel_drift")),
        F.when(F.col("recall") < TARGETS["recall"], F.lit("recall")),
        F.when(F.col("precision") < TARGETS["precision"], F.lit("precision")),
        F.when(F.col("roc_auc").isNull() | (F.col("roc_auc") < TARGETS["roc_auc"]), F.lit("roc_auc")),
    )
    r = F.filter(reasons, lambda x: x.isNotNull())
    return j.select("week_start", "amount_ks", "channel_js", "recall", "precision", "roc_auc", r.alias("reasons"), (F.size(r) > 0).alias("retrain"))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, the candidate with the highest test AUC (F1 where AUC is missing); earlier position wins ties."""
    runs = load(spark, data_dir, "model_runs").where(F.col("split") == "test").dropDuplicates(["run_id", "split", "metric"])
    per = runs.groupBy("experiment", "candidate", "position", "run_id").agg(
        F.max(F.when(F.col("metric") == "roc_auc", F.col("value"))).alias("test_auc"),
        F.max(F.when(F.col("metric") == "f1", F.col("value"))).alias("test_f1"),
    )
    per = per.withColumn("_score", F.coalesce("test_auc", "test_f1")).where(F.col("_score").isNotNull())
    w = Window.partitionBy("experiment").orderBy(F.col("_score").desc(), F.col("position").asc(), F.col("run_id").asc())
    best = per.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return best.select(
        "experiment",
        "candidate",
        "position",
        "run_id",
        "test_auc",
        "test_f1",
        F.when(F.col("test_auc").isNotNull(), "roc_auc").otherwise("f1").alias("criterion"),
    )


SELECT_BEST_MODEL_SQL = """WITH r AS (SELECT DISTINCT run_id, experiment, candidate, position, split, metric, value FROM model_runs WHERE split = 'test'),
c AS (
  SELECT experiment, candidate, position, run_id, max(value) FILTER (WHERE metric = 'roc_auc') AS test_auc,
         max(value) FILTER (WHERE metric = 'f1') AS test_f1
  FROM r GROUP BY 1, 2, 3, 4
)
SELECT experiment, candidate, position, run_id, test_auc, test_f1,
       CASE WHEN test_auc IS NOT NULL THEN 'roc_auc' ELSE 'f1' END AS criterion
FROM c WHERE coalesce(test_auc, test_f1) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY coalesce(test_auc, test_f1) DESC, position, run_id) = 1"""


def latest_log_rows(log: DataFrame) -> DataFrame:
    return latest_per_key(log, "transaction_id", [F.col("scored_at").desc(), F.col("log_id").desc()])


def verdict_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from transaction to verdict per verdict source: count, mean, median, 90th percentile and maximum.

    Tells monitoring how long to wait before a week's labels are mostly in.
    Every verdict row counts (second verdicts included); verdicts for
    transactions missing from the transaction table are left out.
    """
    t = txns(spark, data_dir).select("transaction_id", "timestamp")
    v = load(spark, data_dir, "verdicts").select("transaction_id", "source", "decided_at")
    lag = v.join(t, "transaction_id").select(
        "source", ((F.unix_micros("decided_at") - F.unix_micros("timestamp")) / 86_400_000_000.0).alias("lag_days")
    )
    base = lag.groupBy("source").agg(
        F.count(F.lit(1)).alias("verdicts"), F.avg("lag_days").alias("mean_days"), F.max("lag_days").alias("max_days")
    )
    q = exact_quantiles(lag, "lag_days", [0.5, 0.9], ["source"]).groupBy("source").agg(
        F.max(F.when(F.col("qi") == 0, F.col("value"))).alias("median_days"),
        F.max(F.when(F.col("qi") == 1, F.col("value"))).alias("p90_days"),
    )
    return base.join(q, "source").select("source", "verdicts", "mean_days", "median_days", "p90_days", "max_days")


VERDICT_LAG_REPORT_SQL = f"""WITH {TXNS_SQL}, l AS (
  SELECT v.source, (epoch_us(timezone('UTC', v.decided_at)) - epoch_us(t."timestamp")) / 86400000000.0 AS lag_days
  FROM verdicts v JOIN t USING (transaction_id)
)
SELECT source, count(*) AS verdicts, avg(lag_days) AS mean_days, quantile_cont(lag_days, 0.5) AS median_days,
       quantile_cont(lag_days, 0.9) AS p90_days, max(lag_days) AS max_days
FROM l GROUP BY source"""
