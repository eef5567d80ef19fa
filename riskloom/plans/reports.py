"""Profiling queries over the transaction table.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. The
``*_SQL`` constants state the same result in DuckDB SQL over the raw
tables; the tests compare both.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import hour_of_day, label_key, month_label
from riskloom.operators import reports as R
from riskloom.operators.joins import broadcast_if_small
from riskloom.operators.quantiles import approx_quantiles, exact_quantiles
from riskloom.operators.sequence import previous_rows, with_order
from riskloom.plans.common import RAW_SQL, TXNS_SQL, raw_txns, txns
from riskloom.session import run_dir
from riskloom.sources import sinks
from riskloom.sources.tables import load

AMOUNT_QS = [0.5, 0.95, 0.99]
DISTINCT_COLUMNS = [
    "transaction_id",
    "customer_id",
    "timestamp",
    "amount",
    "merchant_category",
    "merchant_id",
    "device_id",
    "location",
    "channel",
    "transaction_type",
    "ip_address",
    "narration",
    "is_fraud",
    "ingested_at",
]


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and NULLs per column of the raw file, repeats included."""
    return R.null_counts(raw_txns(spark, data_dir))


NULL_COUNTS_SQL = f"""WITH {RAW_SQL}
SELECT column_name, total_rows, null_count FROM (
  SELECT count(*) AS total_rows, {', '.join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in DISTINCT_COLUMNS[:11] + ['geo'] + DISTINCT_COLUMNS[11:])}
  FROM r
) UNPIVOT (null_count FOR column_name IN ({', '.join(DISTINCT_COLUMNS[:11] + ['geo'] + DISTINCT_COLUMNS[11:])}))"""


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values per column of the raw file."""
    return R.distinct_counts(raw_txns(spark, data_dir), DISTINCT_COLUMNS)


DISTINCT_COUNTS_SQL = f"""WITH {RAW_SQL}
SELECT column_name, distinct_count FROM (
  SELECT {', '.join(f"count(DISTINCT {c}) AS {c}" for c in DISTINCT_COLUMNS)} FROM r
) UNPIVOT (distinct_count FOR column_name IN ({', '.join(DISTINCT_COLUMNS)}))"""


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ distinct counts (1% relative error target) for very large inputs."""
    return R.distinct_counts(raw_txns(spark, data_dir), DISTINCT_COLUMNS, approx=True, rsd=0.01)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.describe(txns(spark, data_dir), ["amount", "is_fraud"])


DESCRIBE_NUMERIC_SQL = f"""WITH {TXNS_SQL}, l AS (
  SELECT 'amount' AS column_name, amount::DOUBLE AS x FROM t
  UNION ALL SELECT 'is_fraud', is_fraud::DOUBLE FROM t
)
SELECT column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM l GROUP BY column_name"""


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.label_distribution(txns(spark, data_dir))


LABEL_DISTRIBUTION_SQL = f"""WITH {TXNS_SQL}, c AS (SELECT is_fraud, count(*) AS rows FROM t GROUP BY is_fraud)
SELECT is_fraud, rows, rows / sum(rows) OVER () AS share,
       coalesce(sum(CASE WHEN is_fraud = 1 THEN rows ELSE 0 END) OVER () / sum(rows) OVER (), 0) AS fraud_ratio
FROM c"""


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile of amount, exact and interpolated."""
    return exact_quantiles(txns(spark, data_dir), "amount", AMOUNT_QS).select("q", "value")


AMOUNT_QUANTILES_SQL = f"""WITH {TXNS_SQL}
SELECT unnest([0.5, 0.95, 0.99]::DOUBLE[]) AS q, unnest(quantile_cont(amount, [0.5, 0.95, 0.99])) AS value
FROM t WHERE amount IS NOT NULL"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quantiles with rank error well under 1% of the rows."""
    return approx_quantiles(txns(spark, data_dir), "amount", AMOUNT_QS, accuracy=10000)


def amount_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.amount_stats_by_label(txns(spark, data_dir))


AMOUNT_STATS_BY_LABEL_SQL = f"""WITH {TXNS_SQL}
SELECT is_fraud, count(amount) AS count, avg(amount) AS mean, quantile_cont(amount, 0.5) AS median,
       stddev_samp(amount) AS stddev, max(amount) AS max
FROM t GROUP BY is_fraud"""


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rate_report(txns(spark, data_dir), hour_of_day("timestamp").alias("hour_of_day"))


FRAUD_BY_HOUR_SQL = f"""WITH {TXNS_SQL}
SELECT hour("timestamp") AS hour_of_day, count(*) AS txns, count(*) FILTER (WHERE is_fraud = 1) AS frauds,
       count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate
FROM t GROUP BY 1"""


def fraud_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fraud_by_weekday(txns(spark, data_dir))


FRAUD_BY_WEEKDAY_SQL = f"""WITH {TXNS_SQL}, a AS (
  SELECT (isodow("timestamp") - 1)::INT AS weekday, count(*) AS txns,
         count(*) FILTER (WHERE is_fraud = 1) AS frauds
  FROM t GROUP BY 1
), d AS (
  SELECT * FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'), (4, 'Friday'),
                        (5, 'Saturday'), (6, 'Sunday')) v(weekday, day_name)
)
SELECT d.weekday, d.day_name, a.txns, a.frauds, a.frauds / a.txns AS fraud_rate
FROM d LEFT JOIN a USING (weekday)"""


def fraud_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rate_report(txns(spark, data_dir), F.to_date("timestamp").alias("txn_date"))


FRAUD_BY_DAY_SQL = f"""WITH {TXNS_SQL}
SELECT "timestamp"::DATE AS txn_date, count(*) AS txns, count(*) FILTER (WHERE is_fraud = 1) AS frauds,
       count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate
FROM t GROUP BY 1"""


def fraud_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rate_report(txns(spark, data_dir), month_label("timestamp").alias("txn_month"))


FRAUD_BY_MONTH_SQL = f"""WITH {TXNS_SQL}
SELECT strftime("timestamp", '%Y-%m') AS txn_month, count(*) AS txns,
       count(*) FILTER (WHERE is_fraud = 1) AS frauds, count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate
FROM t GROUP BY 1"""


def fraud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = txns(spark, data_dir).withColumn("category", label_key("merchant_category")).where(F.col("category").isNotNull())
    rates = R.rate_report(t, "category")
    # One row per category: a few dozen rows, so ranking them in one task is cheap.
    ranked = rates.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("txns").desc(), F.col("category").asc())).cast("int")
    )
    return ranked.select("rank", "category", "txns", "frauds", "fraud_rate")


FRAUD_BY_CATEGORY_SQL = f"""WITH {TXNS_SQL}, c AS (
  SELECT lower(trim(merchant_category)) AS category, count(*) AS txns,
         count(*) FILTER (WHERE is_fraud = 1) AS frauds
  FROM t WHERE merchant_category IS NOT NULL GROUP BY 1
)
SELECT row_number() OVER (ORDER BY txns DESC, category)::INT AS rank, category, txns, frauds, frauds / txns AS fraud_rate
FROM c"""


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_summary(txns(spark, data_dir))


CUSTOMER_SUMMARY_SQL = f"""WITH {TXNS_SQL}
SELECT customer_id, count(*) AS txns, coalesce(sum(amount), 0) AS total_amount, avg(amount) AS mean_amount,
       count(*) FILTER (WHERE is_fraud = 1) AS frauds, count(DISTINCT device_id) AS devices,
       count(DISTINCT "timestamp"::DATE) AS active_days, count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate
FROM t GROUP BY customer_id"""


def customer_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_amount_stats(txns(spark, data_dir))


CUSTOMER_AMOUNT_STATS_SQL = f"""WITH {TXNS_SQL}
SELECT customer_id, avg(amount) AS amount_mean, stddev_samp(amount) AS amount_std, max(amount) AS amount_max,
       min(amount) AS amount_min, count(*) FILTER (WHERE is_fraud = 1) AS frauds, count(*) AS txns
FROM t GROUP BY customer_id"""


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_profile(txns(spark, data_dir))


CUSTOMER_PROFILE_SQL = f"""WITH {TXNS_SQL}
SELECT customer_id, count(*) AS total_txns, avg(amount) AS avg_amount,
       CASE WHEN count(amount) = 1 THEN 0.0 ELSE stddev_samp(amount) END AS std_amount,
       count(DISTINCT device_id) AS unique_devices, count(DISTINCT lower(trim(location))) AS unique_locations
FROM t GROUP BY customer_id"""


def customer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_distribution(txns(spark, data_dir))


CUSTOMER_DISTRIBUTION_SQL = f"""WITH {TXNS_SQL}, c AS (
  SELECT customer_id, count(*)::DOUBLE AS txns, coalesce(sum(amount), 0)::DOUBLE AS total_amount,
         (count(*) FILTER (WHERE is_fraud = 1))::DOUBLE AS frauds, count(DISTINCT device_id)::DOUBLE AS devices
  FROM t GROUP BY customer_id
), l AS (
  SELECT 'txns' AS measure, txns AS x FROM c UNION ALL SELECT 'total_amount', total_amount FROM c
  UNION ALL SELECT 'frauds', frauds FROM c UNION ALL SELECT 'devices', devices FROM c
)
SELECT measure, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM l GROUP BY measure"""


def single_use_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.single_use_devices(txns(spark, data_dir))


SINGLE_USE_DEVICES_SQL = f"""WITH {TXNS_SQL}, pairs AS (
  SELECT customer_id, device_id FROM t WHERE device_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) = 1
), c AS (SELECT customer_id, count(*)::DOUBLE AS n FROM pairs GROUP BY 1)
SELECT count(n) AS customers, avg(n) AS mean, stddev_samp(n) AS stddev, min(n) AS min,
       quantile_cont(n, 0.25) AS q25, quantile_cont(n, 0.5) AS q50, quantile_cont(n, 0.75) AS q75, max(n) AS max
FROM c"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = txns(spark, data_dir).select("amount", hour_of_day("timestamp").alias("hour_of_day"), "is_fraud")
    return R.correlation_matrix(t, ["amount", "hour_of_day", "is_fraud"])


CORRELATION_MATRIX_SQL = f"""WITH {TXNS_SQL}, x AS (
  SELECT amount::DOUBLE AS amount, hour("timestamp")::DOUBLE AS hour_of_day, is_fraud::DOUBLE AS is_fraud FROM t
), pairs AS (
  SELECT * FROM (VALUES ('amount'), ('hour_of_day'), ('is_fraud')) a(var_a),
                (VALUES ('amount'), ('hour_of_day'), ('is_fraud')) b(var_b)
), long AS (
  SELECT var_a, var_b,
         CASE var_a WHEN 'amount' THEN amount WHEN 'hour_of_day' THEN hour_of_day ELSE is_fraud END AS a,
         CASE var_b WHEN 'amount' THEN amount WHEN 'hour_of_day' THEN hour_of_day ELSE is_fraud END AS b
  FROM x, pairs
)
SELECT var_a, var_b,
       CASE WHEN count(a * b) < 2 OR var_samp(CASE WHEN b IS NOT NULL THEN a END) = 0
                 OR var_samp(CASE WHEN a IS NOT NULL THEN b END) = 0 THEN NULL
            WHEN var_a = var_b THEN 1.0 ELSE corr(a, b) END AS corr
FROM long GROUP BY var_a, var_b"""


def top_merchants(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return _top_merchants(txns(spark, data_dir), k)


def _top_merchants(t: DataFrame, k: int = 20) -> DataFrame:
    t = t.where(F.col("merchant_id").isNotNull())
    return R.top_k(R.rate_report(t, "merchant_id"), k, [F.col("txns").desc(), F.col("merchant_id").asc()]).select(
        "rank", "merchant_id", "txns", "frauds", "fraud_rate"
    )


TOP_MERCHANTS_SQL = f"""WITH {TXNS_SQL}, c AS (
  SELECT merchant_id, count(*) AS txns, count(*) FILTER (WHERE is_fraud = 1) AS frauds
  FROM t WHERE merchant_id IS NOT NULL GROUP BY 1
)
SELECT row_number() OVER (ORDER BY txns DESC, merchant_id)::INT AS rank, merchant_id, txns, frauds,
       frauds / txns AS fraud_rate
FROM c ORDER BY rank LIMIT 20"""


def top_devices(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return _top_devices(txns(spark, data_dir), k)


def _top_devices(t: DataFrame, k: int = 20) -> DataFrame:
    t = t.where(F.col("device_id").isNotNull())
    per = t.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("txns"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_if(F.col("is_fraud") == 1).alias("frauds"),
    ).withColumn("fraud_rate", F.col("frauds") / F.col("txns"))
    return R.top_k(per, k, [F.col("txns").desc(), F.col("device_id").asc()]).select(
        "rank", "device_id", "txns", "customers", "frauds", "fraud_rate"
    )


TOP_DEVICES_SQL = f"""WITH {TXNS_SQL}, c AS (
  SELECT device_id, count(*) AS txns, count(DISTINCT customer_id) AS customers,
         count(*) FILTER (WHERE is_fraud = 1) AS frauds
  FROM t WHERE device_id IS NOT NULL GROUP BY 1
)
SELECT row_number() OVER (ORDER BY txns DESC, device_id)::INT AS rank, device_id, txns, customers, frauds,
       frauds / txns AS fraud_rate
FROM c ORDER BY rank LIMIT 20"""


def top_fraud_customers(spark: SparkSession, data_dir: str, k: int = 20, min_frauds: int = 1) -> DataFrame:
    return _top_fraud_customers(txns(spark, data_dir), k, min_frauds)


def _top_fraud_customers(t: DataFrame, k: int = 20, min_frauds: int = 1) -> DataFrame:
    per = R.rate_report(t, "customer_id").where(F.col("frauds") >= min_frauds)
    return R.top_k(per, k, [F.col("frauds").desc(), F.col("customer_id").asc()]).select(
        "rank", "customer_id", "frauds", "txns", "fraud_rate"
    )


TOP_FRAUD_CUSTOMERS_SQL = f"""WITH {TXNS_SQL}, c AS (
  SELECT customer_id, count(*) FILTER (WHERE is_fraud = 1) AS frauds, count(*) AS txns
  FROM t GROUP BY 1 HAVING count(*) FILTER (WHERE is_fraud = 1) >= 1
)
SELECT row_number() OVER (ORDER BY frauds DESC, customer_id)::INT AS rank, customer_id, frauds, txns,
       frauds / txns AS fraud_rate
FROM c ORDER BY rank LIMIT 20"""


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    t = txns(spark, data_dir)
    return R.top_values(t, "merchant_category", 10).unionByName(R.top_values(t, "merchant_id", 5))


TOP_VALUES_SQL = f"""WITH {TXNS_SQL}, c AS (
  SELECT 'merchant_category' AS column_name, merchant_category AS value, count(*) AS count
  FROM t WHERE merchant_category IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'merchant_id', merchant_id, count(*) FROM t WHERE merchant_id IS NOT NULL GROUP BY 2
), r AS (
  SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value)::INT AS rank, value, count
  FROM c
)
SELECT * FROM r WHERE (column_name = 'merchant_category' AND rank <= 10) OR (column_name = 'merchant_id' AND rank <= 5)"""


TIMELINE_COLS = ["transaction_id", "customer_id", "timestamp", "amount", "is_fraud"]


def head_tail(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First and last ``n`` transactions in time order (two top-k scans, no full sort)."""
    t = txns(spark, data_dir).select(*TIMELINE_COLS)
    head = R.top_k(t, n, [F.col("timestamp").asc(), F.col("transaction_id").asc()])
    tail = R.top_k(t, n, [F.col("timestamp").desc(), F.col("transaction_id").desc()])
    return head.select(F.lit("head").alias("part"), F.col("rank").alias("position"), *TIMELINE_COLS).unionByName(
        tail.select(F.lit("tail").alias("part"), F.col("rank").alias("position"), *TIMELINE_COLS)
    )


HEAD_TAIL_SQL = f"""WITH {TXNS_SQL}, o AS (
  SELECT *, row_number() OVER (ORDER BY "timestamp", transaction_id) AS a,
            row_number() OVER (ORDER BY "timestamp" DESC, transaction_id DESC) AS d
  FROM t
)
SELECT 'head' AS part, a::INT AS position, transaction_id, customer_id, "timestamp", amount, is_fraud FROM o WHERE a <= 5
UNION ALL
SELECT 'tail', d::INT, transaction_id, customer_id, "timestamp", amount, is_fraud FROM o WHERE d <= 5"""


def top_customer_timeline(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    t = txns(spark, data_dir)
    busiest = (
        t.groupBy("customer_id").agg(F.count(F.lit(1)).alias("c")).orderBy(F.col("c").desc(), F.col("customer_id")).limit(1)
    )
    rows = t.join(F.broadcast(busiest.select("customer_id")), "customer_id")  # exactly one row
    cols = ["transaction_id", "customer_id", "timestamp", "amount", "merchant_category", "device_id", "location", "is_fraud"]
    return R.top_k(rows.select(*cols), n, [F.col("timestamp").asc(), F.col("transaction_id").asc()]).select(
        F.col("rank").alias("position"), *cols
    )


TOP_CUSTOMER_TIMELINE_SQL = f"""WITH {TXNS_SQL}, b AS (
  SELECT customer_id FROM t GROUP BY 1 ORDER BY count(*) DESC, customer_id LIMIT 1
)
SELECT row_number() OVER (ORDER BY "timestamp", transaction_id)::INT AS position, transaction_id, customer_id,
       "timestamp", amount, merchant_category, device_id, location, is_fraud
FROM t JOIN b USING (customer_id) ORDER BY position LIMIT 10"""


def history_before_frauds(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each fraud, the customer's last ``n`` rows up to and including it."""
    cols = ["transaction_id", "customer_id", "timestamp", "amount", "is_fraud"]
    t = with_order(txns(spark, data_dir).select(*cols))
    prev = previous_rows(t, ["customer_id"], cols, k=n - 1)
    anchors = prev.where(F.col("is_fraud") == 1)
    entries = [F.struct(F.lit(0).alias("steps_back"), *[F.col(c).alias(c) for c in cols])]
    for j in range(1, n):
        entries.append(
            F.when(
                F.col(f"prev{j}__exists") == 1,
                F.struct(F.lit(j).alias("steps_back"), *[F.col(f"prev{j}_{c}").alias(c) for c in cols]),
            )
        )
    return anchors.select(
        F.col("transaction_id").alias("anchor_id"), F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e")
    ).select("anchor_id", F.col("e.steps_back").cast("int").alias("steps_back"), *[F.col(f"e.{c}").alias(c) for c in cols])


HISTORY_BEFORE_FRAUDS_SQL = f"""WITH {TXNS_SQL}, o AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY "timestamp", transaction_id) AS rn FROM t
)
SELECT a.transaction_id AS anchor_id, (a.rn - h.rn)::INT AS steps_back, h.transaction_id, h.customer_id,
       h."timestamp", h.amount, h.is_fraud
FROM o a JOIN o h ON a.customer_id = h.customer_id AND h.rn <= a.rn AND h.rn > a.rn - 10
WHERE a.is_fraud = 1"""


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    t = txns(spark, data_dir).where(F.col("amount").isNotNull()).select(
        "amount", F.log1p("amount").alias("amount_log"), "is_fraud"
    )
    parts = [
        R.histogram(t, "amount", 100, "amount"),
        R.histogram(t, "amount_log", 100, "amount_log"),
        R.histogram(t.where(F.col("is_fraud") == 0), "amount_log", 60, "amount_log", F.lit(0)),
        R.histogram(t.where(F.col("is_fraud") == 1), "amount_log", 60, "amount_log", F.lit(1)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


AMOUNT_HISTOGRAM_SQL = f"""WITH {TXNS_SQL}, v AS (
  SELECT 'amount' AS series, NULL::INT AS label, 100 AS bins, amount AS x FROM t WHERE amount IS NOT NULL
  UNION ALL SELECT 'amount_log', NULL, 100, ln(1 + amount) FROM t WHERE amount IS NOT NULL
  UNION ALL SELECT 'amount_log', is_fraud, 60, ln(1 + amount) FROM t WHERE amount IS NOT NULL
), rng AS (
  SELECT series, label, bins, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / any_value(bins) AS w
  FROM v GROUP BY series, label, bins
), c AS (
  SELECT v.series, v.label,
         CASE WHEN hi = lo THEN 0 ELSE least(floor((x - lo) / w), v.bins - 1) END::INT AS bin, count(*) AS count
  FROM v JOIN rng ON v.series = rng.series AND v.label IS NOT DISTINCT FROM rng.label AND v.bins = rng.bins
  GROUP BY 1, 2, 3
), spine AS (
  SELECT series, label, lo, w, unnest(range(0, bins)) AS bin FROM rng
)
SELECT s.series, s.label, s.bin::INT AS bin, s.lo + s.bin * s.w AS lower, s.lo + s.bin * s.w + s.w AS upper,
       coalesce(c.count, 0) AS count
FROM spine s LEFT JOIN c ON s.series = c.series AND s.label IS NOT DISTINCT FROM c.label AND s.bin = c.bin"""


def trimmed(spark: SparkSession, data_dir: str, q: float = 0.99) -> DataFrame:
    """Rows whose amount is at or below the table-wide quantile ``q``; NULL amounts dropped."""
    t = txns(spark, data_dir)
    cut = exact_quantiles(t, "amount", [q]).select(F.col("value").alias("_cut"))
    return t.crossJoin(cut).where(F.col("amount") <= F.col("_cut")).drop("_cut")  # one-row side


def trim_to_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    return trimmed(spark, data_dir).select("transaction_id", "customer_id", "amount", "is_fraud")


TRIM_TO_QUANTILE_SQL = f"""WITH {TXNS_SQL}, q AS (SELECT quantile_cont(amount, 0.99) AS cut FROM t)
SELECT transaction_id, customer_id, amount, is_fraud FROM t, q WHERE amount <= cut"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.box_stats(trimmed(spark, data_dir)).select(
        "is_fraud", "rows", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"
    )


BOX_STATS_SQL = f"""WITH {TXNS_SQL}, q AS (SELECT quantile_cont(amount, 0.99) AS cut FROM t),
tr AS (SELECT t.* FROM t, q WHERE amount <= cut),
s AS (
  SELECT is_fraud, count(*) AS rows, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
         quantile_cont(amount, 0.75) AS q3
  FROM tr GROUP BY is_fraud
), w AS (
  SELECT s.*, q3 - q1 AS iqr,
         (SELECT min(amount) FROM tr WHERE tr.is_fraud = s.is_fraud AND amount >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
         (SELECT max(amount) FROM tr WHERE tr.is_fraud = s.is_fraud AND amount <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
  FROM s
)
SELECT w.is_fraud, rows, q1, median, q3, iqr, lower_whisker, upper_whisker,
       (SELECT count(*) FROM tr WHERE tr.is_fraud = w.is_fraud AND (amount < lower_whisker OR amount > upper_whisker)) AS outliers
FROM w"""


def ratio_density(spark: SparkSession, data_dir: str) -> DataFrame:
    t = txns(spark, data_dir)
    means = t.groupBy("customer_id").agg(F.avg("amount").alias("m"))
    ratios = t.where(F.col("amount").isNotNull()).join(means, "customer_id").select(
        "is_fraud", (F.col("amount") / (F.col("m") + F.lit(1e-9))).alias("ratio")
    )
    return R.ratio_density(ratios)


RATIO_DENSITY_SQL = f"""WITH {TXNS_SQL}, m AS (SELECT customer_id, avg(amount) AS m FROM t GROUP BY 1),
r AS (SELECT is_fraud, amount / (m + 1e-9) AS ratio FROM t JOIN m USING (customer_id) WHERE amount IS NOT NULL),
bw AS (SELECT is_fraud, count(*) AS n, stddev_samp(ratio) * pow(count(*), -0.2) AS h FROM r GROUP BY 1),
g AS (SELECT i * 0.25 AS x FROM range(0, 201) tt(i))
SELECT bw.is_fraud, g.x,
       CASE WHEN h > 0 THEN (SELECT sum(exp(-pow(g.x - ratio, 2) / (2 * h * h))) FROM r WHERE r.is_fraud = bw.is_fraud)
                             / (n * h * sqrt(2 * pi())) END AS density
FROM bw, g"""


def customer_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_habits(txns(spark, data_dir))


CUSTOMER_HABITS_SQL = f"""WITH {TXNS_SQL},
dev AS (SELECT customer_id, device_id AS v, count(*) AS c FROM t WHERE device_id IS NOT NULL GROUP BY 1, 2),
ch AS (SELECT customer_id, channel AS v, count(*) AS c FROM t WHERE channel IS NOT NULL GROUP BY 1, 2),
loc AS (SELECT customer_id, lower(trim(location)) AS v, count(*) AS c FROM t WHERE location IS NOT NULL GROUP BY 1, 2),
cat AS (SELECT customer_id, lower(trim(merchant_category)) AS v, count(*) AS c FROM t WHERE merchant_category IS NOT NULL GROUP BY 1, 2),
udev AS (SELECT customer_id, v FROM dev QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY c DESC, v) = 1),
uch AS (SELECT customer_id, v FROM ch QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY c DESC, v) = 1),
uloc AS (SELECT customer_id, v FROM loc QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY c DESC, v) = 1),
tc AS (
  SELECT customer_id, list(v ORDER BY c DESC, v) AS cats FROM (
    SELECT * FROM cat QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY c DESC, v) <= 3
  ) GROUP BY 1
),
b AS (
  SELECT customer_id, quantile_cont(hour("timestamp"), 0.5) AS median_hour, count(*) AS n,
         count(DISTINCT "timestamp"::DATE) AS days, max("timestamp"::DATE) - min("timestamp"::DATE) + 1 AS span
  FROM t GROUP BY 1
)
SELECT b.customer_id, udev.v AS usual_device, uch.v AS usual_channel, uloc.v AS usual_location, median_hour,
       coalesce(tc.cats, []) AS top_categories, n / days AS txns_per_active_day, n * 7.0 / span AS txns_per_week
FROM b LEFT JOIN udev USING (customer_id) LEFT JOIN uch USING (customer_id) LEFT JOIN uloc USING (customer_id)
LEFT JOIN tc USING (customer_id)"""


def merchant_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = txns(spark, data_dir).where(F.col("merchant_id").isNotNull())
    counts = R.rate_report(t, "merchant_id").drop("fraud_rate")
    merchants = load(spark, data_dir, "merchants")
    places = broadcast_if_small(
        load(spark, data_dir, "place_risk").select(
            label_key("location").alias("_pk"), F.col("risk_score").alias("place_risk_score"), "is_high_risk"
        )
    )
    out = (
        merchants.select("merchant_id", "merchant_category", "location")
        .join(counts, "merchant_id", "left")
        .withColumn("_pk", label_key("location"))
        .join(places, "_pk", "left")
    )
    return out.select(
        "merchant_id",
        "merchant_category",
        "location",
        F.coalesce("txns", F.lit(0)).alias("txns"),
        F.coalesce("frauds", F.lit(0)).alias("frauds"),
        (F.col("frauds") / F.col("txns")).alias("fraud_rate"),
        "place_risk_score",
        F.coalesce("is_high_risk", F.lit(0)).alias("is_high_risk"),
    )


MERCHANT_RISK_REPORT_SQL = f"""WITH {TXNS_SQL}, c AS (
  SELECT merchant_id, count(*) AS txns, count(*) FILTER (WHERE is_fraud = 1) AS frauds FROM t GROUP BY 1
)
SELECT m.merchant_id, m.merchant_category, m.location, coalesce(c.txns, 0) AS txns, coalesce(c.frauds, 0) AS frauds,
       c.frauds / c.txns AS fraud_rate, p.risk_score AS place_risk_score, coalesce(p.is_high_risk, 0) AS is_high_risk
FROM merchants m LEFT JOIN c USING (merchant_id)
LEFT JOIN place_risk p ON lower(trim(m.location)) = lower(trim(p.location))"""


def dataset_summary(t: DataFrame) -> DataFrame:
    """One row: size, label balance, distinct customers and merchants, amount centre and tail."""
    base = t.agg(
        F.count(F.lit(1)).alias("total_txns"),
        F.count_if(F.col("is_fraud") == 1).alias("total_frauds"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("merchant_id").alias("unique_merchants"),
        F.avg("amount").alias("amount_mean"),
    )
    q = exact_quantiles(t, "amount", [0.5, 0.99]).agg(
        F.max(F.when(F.col("qi") == 0, F.col("value"))).alias("amount_median"),
        F.max(F.when(F.col("qi") == 1, F.col("value"))).alias("amount_p99"),
    )
    return base.crossJoin(q).select(  # both sides are single rows
        "total_txns",
        "total_frauds",
        F.coalesce(F.try_divide(F.col("total_frauds").cast("double"), F.col("total_txns").cast("double")), F.lit(0.0)).alias("fraud_ratio"),
        "unique_customers",
        "unique_merchants",
        "amount_mean",
        "amount_median",
        "amount_p99",
    )


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiling job: write the reports under a fresh run folder and return the one-row summary.

    The columns that the reports read are deduplicated and stored once, and shared by every report.
    """
    out = run_dir(spark, "profile_transactions")
    t = txns(spark, data_dir).select("customer_id", "merchant_id", "device_id", "timestamp", "amount", "is_fraud")
    t = sinks.stored(t, "profiled_transactions")
    reports = {
        "null_counts": null_counts(spark, data_dir),
        "describe_numeric": R.describe(t, ["amount", "is_fraud"]),
        "fraud_by_hour": R.rate_report(t, hour_of_day("timestamp").alias("hour_of_day")),
        "fraud_by_weekday": R.fraud_by_weekday(t),
        "fraud_by_day": R.rate_report(t, F.to_date("timestamp").alias("txn_date")),
        "top_merchants": _top_merchants(t),
        "top_devices": _top_devices(t),
        "top_fraud_customers": _top_fraud_customers(t),
        "customer_summary": R.customer_summary(t),
    }
    for name, df in reports.items():
        sinks.write_table(df, f"{out}/{name}", fmt="csv")
    summary = dataset_summary(t)
    row = summary.collect()[0].asDict()  # a single row
    summary = spark.createDataFrame([tuple(row.values())], summary.schema)
    summary.coalesce(1).write.mode("errorifexists").json(f"{out}/summary_json")
    lines = spark.createDataFrame([(f"{k}: {v}",) for k, v in row.items()], "value string")
    lines.coalesce(1).write.mode("errorifexists").text(f"{out}/summary_text")
    return summary


PROFILE_TRANSACTIONS_SQL = f"""WITH {TXNS_SQL}
SELECT count(*) AS total_txns, count(*) FILTER (WHERE is_fraud = 1) AS total_frauds,
       coalesce(count(*) FILTER (WHERE is_fraud = 1) / count(*), 0) AS fraud_ratio,
       count(DISTINCT customer_id) AS unique_customers, count(DISTINCT merchant_id) AS unique_merchants,
       avg(amount) AS amount_mean, quantile_cont(amount, 0.5) AS amount_median, quantile_cont(amount, 0.99) AS amount_p99
FROM t"""


def summary_as_json(row: dict) -> str:
    return json.dumps(row, default=str)


def shared_device_report(spark: SparkSession, data_dir: str, min_customers: int = 2) -> DataFrame:
    """Devices used by at least ``min_customers`` customers, with transactions, frauds and fraud rate.

    Devices shared across customers are a common sign of fraud rings and of
    agents paying for others; the distinct customer count is a two-level
    aggregation, so a heavily used device is combined before the shuffle.
    """
    t = txns(spark, data_dir).where(F.col("device_id").isNotNull())
    per = t.groupBy("device_id").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("txns"),
        F.count_if(F.col("is_fraud") == 1).alias("frauds"),
    )
    return per.where(F.col("customers") >= min_customers).select(
        "device_id", "customers", "txns", "frauds", (F.col("frauds") / F.col("txns")).alias("fraud_rate")
    )


SHARED_DEVICE_REPORT_SQL = f"""WITH {TXNS_SQL}
SELECT device_id, count(DISTINCT customer_id) AS customers, count(*) AS txns,
       count(*) FILTER (WHERE is_fraud = 1) AS frauds, count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate
FROM t WHERE device_id IS NOT NULL GROUP BY device_id HAVING count(DISTINCT customer_id) >= 2"""
