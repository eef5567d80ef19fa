"""Shared pieces of the runnable queries.

``TXNS_SQL`` is the DuckDB statement of the deduplicated transaction table
used by the reference SQL of each query: one row per transaction id, the
latest delivery, with times as UTC wall-clock values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.tables import load, transactions

TXNS_SQL = """t AS (
  SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp", timezone('UTC', ingested_at) AS ingested_at)
  FROM txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)"""

RAW_SQL = """r AS (
  SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp", timezone('UTC', ingested_at) AS ingested_at)
  FROM txns
)"""

# Latest non-null score per transaction paired with its latest verdict.
PAIRS_SQL = """s AS (
  SELECT * REPLACE (timezone('UTC', scored_at) AS scored_at) FROM score_log
  WHERE fraud_score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY scored_at DESC, log_id DESC) = 1
), v AS (
  SELECT * REPLACE (timezone('UTC', decided_at) AS decided_at) FROM verdicts
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY decided_at DESC, verdict_id DESC) = 1
), p AS (
  SELECT s.transaction_id, s.fraud_score AS score, s.model_version, s.scored_at, v.verdict AS label
  FROM s JOIN v USING (transaction_id)
)"""


def txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions(spark, data_dir)


def raw_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "txns")
