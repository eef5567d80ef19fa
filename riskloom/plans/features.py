"""Feature queries: one row per transaction unless stated otherwise.

Each function takes ``(spark, data_dir)``. ``*_SQL`` constants state the same
result in DuckDB SQL; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import features as FE
from riskloom.operators.joins import broadcast_if_small
from riskloom.plans.common import TXNS_SQL, txns
from riskloom.sources.tables import load

# Earlier rows of the same customer in (timestamp, transaction_id) order.
_EARLIER = """a.customer_id = b.customer_id
      AND (b."timestamp" < a."timestamp" OR (b."timestamp" = a."timestamp" AND b.transaction_id < a.transaction_id))"""

_ORDERED = f"""{TXNS_SQL}, o AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY "timestamp", transaction_id) AS rn FROM t
)"""


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.time_parts(txns(spark, data_dir))


TIME_FEATURES_SQL = f"""WITH {TXNS_SQL}
SELECT transaction_id, hour("timestamp")::INT AS hour_of_day, (isodow("timestamp") - 1)::INT AS weekday,
       dayname("timestamp") AS day_name, "timestamp"::DATE AS txn_date, strftime("timestamp", '%Y-%m') AS txn_month,
       (hour("timestamp") <= 5)::INT AS is_night, (hour("timestamp") <= 5 OR hour("timestamp") = 23)::INT AS is_night_late,
       (isodow("timestamp") >= 6)::INT AS is_weekend,
       CASE WHEN hour("timestamp") < 6 THEN 'Night' WHEN hour("timestamp") < 12 THEN 'Morning'
            WHEN hour("timestamp") < 18 THEN 'Afternoon' ELSE 'Evening' END AS time_of_day
FROM t"""


def amount_deviation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.amount_deviation(txns(spark, data_dir))


AMOUNT_DEVIATION_FEATURES_SQL = f"""WITH {TXNS_SQL}, p AS (
  SELECT customer_id, avg(amount) AS avg_amount,
         CASE WHEN count(amount) = 1 THEN 0.0 ELSE stddev_samp(amount) END AS std_amount
  FROM t GROUP BY 1
)
SELECT transaction_id, customer_id, ln(1 + amount) AS amount_log, avg_amount, std_amount,
       amount / (avg_amount + 0.000001) AS amount_to_avg_ratio,
       coalesce(abs(amount - avg_amount) > 3 * std_amount, false)::INT AS is_high_deviation
FROM t JOIN p USING (customer_id)"""


def customer_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "customer_profiles")


def attach_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.attach_profile(txns(spark, data_dir), customer_profile_table(spark, data_dir))


ATTACH_CUSTOMER_PROFILE_SQL = f"""WITH {TXNS_SQL}
SELECT t.transaction_id, t.customer_id, t.amount, p.income, p.spending_ratio, p.home_location,
       CASE WHEN t.location IS NULL OR p.home_location IS NULL THEN NULL
            ELSE (lower(trim(t.location)) = lower(trim(p.home_location)))::INT END AS is_home
FROM t LEFT JOIN customer_profiles p USING (customer_id)"""


def attach_place_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    lookup = broadcast_if_small(load(spark, data_dir, "place_risk"))
    return FE.attach_place_risk(txns(spark, data_dir), lookup)


ATTACH_PLACE_RISK_SQL = f"""WITH {TXNS_SQL}
SELECT t.transaction_id, lower(trim(t.location)) AS place_key, p.risk_score AS place_risk_score,
       coalesce(p.is_high_risk, 0) AS is_high_risk
FROM t LEFT JOIN place_risk p ON lower(trim(t.location)) = lower(trim(p.location))"""


def rule_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.rule_risk(txns(spark, data_dir), customer_profile_table(spark, data_dir))


RULE_RISK_SCORE_SQL = f"""WITH {_ORDERED}, x AS (
  SELECT o.*, p.income, p.home_location, list_transform(p.preferred_categories, lambda c: lower(trim(c))) AS pref,
         (rn = 1 OR device_id IS DISTINCT FROM lag(device_id) OVER (PARTITION BY customer_id ORDER BY rn)) AS dev_change
  FROM o LEFT JOIN customer_profiles p USING (customer_id)
), f AS (
  SELECT transaction_id,
         coalesce(amount > 0.8 * income, false) AS r1,
         coalesce(lower(trim(location)) <> lower(trim(home_location)), false) AS r2,
         dev_change AS r3,
         hour("timestamp") < 5 AS r4,
         coalesce(merchant_category IS NOT NULL AND pref IS NOT NULL
                  AND NOT list_contains(pref, lower(trim(merchant_category))), false) AS r5
  FROM x
)
SELECT transaction_id,
       0.02::DOUBLE + CASE WHEN r1 THEN 0.20::DOUBLE ELSE 0.0 END + CASE WHEN r2 THEN 0.15::DOUBLE ELSE 0.0 END
            + CASE WHEN r3 THEN 0.10::DOUBLE ELSE 0.0 END + CASE WHEN r4 THEN 0.10::DOUBLE ELSE 0.0 END
            + CASE WHEN r5 THEN 0.10::DOUBLE ELSE 0.0 END AS risk_score,
       concat_ws(',', CASE WHEN r1 THEN 'high_amount' END, CASE WHEN r2 THEN 'away_from_home' END,
                 CASE WHEN r3 THEN 'device_change' END, CASE WHEN r4 THEN 'night' END,
                 CASE WHEN r5 THEN 'unusual_category' END) AS rules_fired
FROM f"""


def sequence_change_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.sequence_changes(txns(spark, data_dir))


SEQUENCE_CHANGE_FLAGS_SQL = f"""WITH {_ORDERED}, l AS (
  SELECT *, lag(device_id) OVER w AS pd, lag(location) OVER w AS pl, lag(merchant_id) OVER w AS pm
  FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY rn)
)
SELECT transaction_id, customer_id,
       (rn = 1 OR device_id IS DISTINCT FROM pd)::INT AS is_new_device,
       (rn = 1 OR location IS DISTINCT FROM pl)::INT AS is_new_location,
       (rn > 1 AND merchant_id IS NOT DISTINCT FROM pm)::INT AS same_merchant,
       (rn > 1 AND location IS NOT DISTINCT FROM pl)::INT AS same_location
FROM l"""


def first_seen_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.first_seen(txns(spark, data_dir))


FIRST_SEEN_FLAGS_SQL = f"""WITH {_ORDERED}
SELECT a.transaction_id, a.customer_id,
       (a.device_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM o b WHERE b.customer_id = a.customer_id AND b.rn < a.rn
            AND b.device_id = a.device_id))::INT AS device_first_seen,
       (a.location IS NOT NULL AND NOT EXISTS (SELECT 1 FROM o b WHERE b.customer_id = a.customer_id AND b.rn < a.rn
            AND lower(trim(b.location)) = lower(trim(a.location))))::INT AS location_first_seen,
       (a.merchant_id IS NOT NULL AND EXISTS (SELECT 1 FROM o b WHERE b.customer_id = a.customer_id AND b.rn < a.rn
            AND b.merchant_id = a.merchant_id))::INT AS merchant_known
FROM o a"""


def rolling_txn_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.rolling_counts(txns(spark, data_dir))


ROLLING_TXN_COUNTS_SQL = f"""WITH {TXNS_SQL}
SELECT a.transaction_id, a.customer_id,
       count(b.transaction_id) FILTER (WHERE b."timestamp" > a."timestamp" - INTERVAL 1 DAY) AS txns_last_1d,
       count(b.transaction_id) FILTER (WHERE b."timestamp" > a."timestamp" - INTERVAL 7 DAY) AS txns_last_7d,
       count(b.transaction_id) AS txns_last_30d
FROM t a LEFT JOIN t b ON {_EARLIER} AND b."timestamp" > a."timestamp" - INTERVAL 30 DAY
GROUP BY a.transaction_id, a.customer_id"""


def moving_avg_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.moving_avg_rows(txns(spark, data_dir))


MOVING_AVG_ROWS_SQL = f"""WITH {_ORDERED}, m AS (
  SELECT transaction_id, customer_id, amount,
         avg(amount) OVER (PARTITION BY customer_id ORDER BY rn ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS a
  FROM o
)
SELECT transaction_id, customer_id, a AS avg_last_7_rows, amount / (a + 0.000001) AS amount_ratio FROM m"""


def short_gap_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.short_gap_count(txns(spark, data_dir))


SHORT_GAP_COUNT_SQL = f"""WITH {_ORDERED}, g AS (
  SELECT *, coalesce(epoch("timestamp") - epoch(lag("timestamp") OVER (PARTITION BY customer_id ORDER BY rn)) < 86400,
                     false)::INT AS s
  FROM o
)
SELECT transaction_id, customer_id, sum(s) OVER (PARTITION BY customer_id ORDER BY rn)::BIGINT AS short_gaps FROM g"""


def trailing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.trailing_stats(txns(spark, data_dir))


TRAILING_STATS_SQL = f"""WITH {TXNS_SQL}, s AS (
  SELECT a.transaction_id, a.customer_id, a.amount, avg(b.amount) AS m, stddev_samp(b.amount) AS sd,
         avg(hour(b."timestamp")) AS h
  FROM t a LEFT JOIN t b ON {_EARLIER} AND b."timestamp" > a."timestamp" - INTERVAL 7 DAY
  GROUP BY a.transaction_id, a.customer_id, a.amount
)
SELECT transaction_id, customer_id, m AS avg_amount_7d, sd AS std_amount_7d, h AS avg_hour_7d,
       amount - m AS amount_minus_avg
FROM s"""


def trailing_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.trailing_distinct(txns(spark, data_dir))


TRAILING_DISTINCT_SQL = f"""WITH {TXNS_SQL}
SELECT a.transaction_id, a.customer_id, count(DISTINCT b.device_id) AS devices_30d,
       count(DISTINCT lower(trim(b.location))) AS locations_30d
FROM t a JOIN t b ON a.customer_id = b.customer_id
     AND (b."timestamp" < a."timestamp" OR (b."timestamp" = a."timestamp" AND b.transaction_id <= a.transaction_id))
     AND b."timestamp" > a."timestamp" - INTERVAL 30 DAY
GROUP BY a.transaction_id, a.customer_id"""


def time_since_last(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.time_since_last(txns(spark, data_dir))


TIME_SINCE_LAST_SQL = f"""WITH {_ORDERED}, l AS (
  SELECT *, (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY customer_id ORDER BY rn))) // 1000000 AS s
  FROM o
)
SELECT transaction_id, customer_id, s AS seconds_since_last, s / 3600 AS hours_since_last FROM l"""


def entity_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.entity_velocity(txns(spark, data_dir))


ENTITY_VELOCITY_SQL = f"""WITH {TXNS_SQL}
SELECT a.transaction_id,
       CASE WHEN a.merchant_id IS NOT NULL THEN (SELECT count(*) FROM t b WHERE b.merchant_id = a.merchant_id
            AND (b."timestamp" < a."timestamp" OR (b."timestamp" = a."timestamp" AND b.transaction_id < a.transaction_id))
            AND b."timestamp" > a."timestamp" - INTERVAL 1 HOUR) END AS merchant_velocity,
       CASE WHEN a.device_id IS NOT NULL THEN (SELECT count(*) FROM t b WHERE b.device_id = a.device_id
            AND (b."timestamp" < a."timestamp" OR (b."timestamp" = a."timestamp" AND b.transaction_id < a.transaction_id))
            AND b."timestamp" > a."timestamp" - INTERVAL 1 HOUR) END AS device_velocity
FROM t a"""


def customer_history_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.history_age(txns(spark, data_dir))


CUSTOMER_HISTORY_AGE_SQL = f"""WITH {TXNS_SQL}
SELECT transaction_id, customer_id,
       ("timestamp"::DATE - min("timestamp"::DATE) OVER (PARTITION BY customer_id))::INT AS history_age_days
FROM t"""


def amount_is_unusual(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.amount_is_unusual(txns(spark, data_dir))


AMOUNT_IS_UNUSUAL_SQL = f"""WITH {_ORDERED}, s AS (
  SELECT *, avg(amount) OVER w AS pm, stddev_samp(amount) OVER w AS ps
  FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT transaction_id, customer_id, pm AS prior_mean, ps AS prior_std,
       coalesce(amount IS NOT NULL AND ps IS NOT NULL AND abs(amount - pm) > 3 * ps, false)::INT AS amount_is_unusual
FROM s"""


def unusual_time_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.unusual_time(txns(spark, data_dir))


UNUSUAL_TIME_FLAG_SQL = f"""WITH {_ORDERED}, b AS (
  SELECT *, CASE WHEN hour("timestamp") < 6 THEN 'Night' WHEN hour("timestamp") < 12 THEN 'Morning'
                 WHEN hour("timestamp") < 18 THEN 'Afternoon' ELSE 'Evening' END AS time_band
  FROM o
), c AS (
  SELECT *, rn - 1 AS prior_rows,
         count(*) OVER (PARTITION BY customer_id, time_band ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS same
  FROM b
)
SELECT transaction_id, customer_id, time_band, prior_rows,
       CASE WHEN prior_rows > 0 THEN same / prior_rows END AS band_share,
       (prior_rows >= 5 AND same / prior_rows < 0.10)::INT AS unusual_time
FROM c"""


def rapid_fire_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.rapid_fire(txns(spark, data_dir))


RAPID_FIRE_FLAG_SQL = f"""WITH {_ORDERED}, l AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY customer_id ORDER BY rn) AS pt FROM o
)
SELECT a.transaction_id, a.customer_id,
       (SELECT count(*) FROM o b WHERE b.customer_id = a.customer_id AND b.rn < a.rn
          AND b."timestamp" > a."timestamp" - INTERVAL 10 MINUTE) AS rows_last_10m,
       coalesce(a."timestamp" - a.pt <= INTERVAL 10 MINUTE, false)::INT AS rapid_fire
FROM l a"""


def geo_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.geo_distance(txns(spark, data_dir), customer_profile_table(spark, data_dir))


GEO_DISTANCE_SQL = f"""WITH {_ORDERED}, l AS (
  SELECT o.*, lag(geo.lat) OVER w AS plat, lag(geo.lon) OVER w AS plon,
         p.home_geo.lat AS hlat, p.home_geo.lon AS hlon
  FROM o LEFT JOIN customer_profiles p USING (customer_id)
  WINDOW w AS (PARTITION BY o.customer_id ORDER BY rn)
)
SELECT transaction_id, customer_id,
       2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(geo.lat - plat) / 2), 2)
         + cos(radians(plat)) * cos(radians(geo.lat)) * pow(sin(radians(geo.lon - plon) / 2), 2)))) AS km_from_previous,
       2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(hlat - geo.lat) / 2), 2)
         + cos(radians(geo.lat)) * cos(radians(hlat)) * pow(sin(radians(hlon - geo.lon) / 2), 2)))) AS km_from_home
FROM l"""


def flag_unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount beyond three deviations of the customer's mean, with device change and 7-day count."""
    t = txns(spark, data_dir)
    dev = FE.amount_deviation(t).where(F.col("is_high_deviation") == 1)
    seq = FE.sequence_changes(t).select("transaction_id", "is_new_device")
    roll = FE.rolling_counts(t, {"txns_last_7d": 7}).select("transaction_id", "txns_last_7d")
    base = t.select("transaction_id", "timestamp", "amount")
    return (
        dev.join(base, "transaction_id")
        .join(seq, "transaction_id")
        .join(roll, "transaction_id")
        .select(
            "transaction_id",
            "customer_id",
            "timestamp",
            "amount",
            "avg_amount",
            "std_amount",
            "amount_to_avg_ratio",
            "is_new_device",
            "txns_last_7d",
        )
    )


FLAG_UNUSUAL_TRANSACTIONS_SQL = f"""WITH {_ORDERED}, p AS (
  SELECT customer_id, avg(amount) AS avg_amount,
         CASE WHEN count(amount) = 1 THEN 0.0 ELSE stddev_samp(amount) END AS std_amount
  FROM t GROUP BY 1
), l AS (
  SELECT o.*, (rn = 1 OR device_id IS DISTINCT FROM lag(device_id) OVER (PARTITION BY customer_id ORDER BY rn))::INT AS is_new_device
  FROM o
)
SELECT a.transaction_id, a.customer_id, a."timestamp", a.amount, avg_amount, std_amount,
       a.amount / (avg_amount + 0.000001) AS amount_to_avg_ratio, a.is_new_device,
       (SELECT count(*) FROM o b WHERE b.customer_id = a.customer_id AND b.rn < a.rn
          AND b."timestamp" > a."timestamp" - INTERVAL 7 DAY) AS txns_last_7d
FROM l a JOIN p USING (customer_id)
WHERE abs(a.amount - avg_amount) > 3 * std_amount"""
