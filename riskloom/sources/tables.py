"""Declared schemas and validated reads of the payment tables.

Schemas are fixed at the source instead of inferred, so a file with a
drifted layout fails at read time. Every loader reads Parquet (or CSV with
the same schema) and keeps Spark's scan pushdown: callers select and filter
after loading and Catalyst prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.session import configure, table_path

GEO = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])

TXNS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("geo", GEO),
        T.StructField("narration", T.StringType()),
        T.StructField("is_fraud", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("income", T.DoubleType()),
        T.StructField("spending_ratio", T.DoubleType()),
        T.StructField("home_location", T.StringType()),
        T.StructField("preferred_categories", T.ArrayType(T.StringType())),
        T.StructField("home_geo", GEO),
        T.StructField("signup_date", T.DateType()),
    ]
)

MERCHANTS_SCHEMA = T.StructType(
    [
        T.StructField("merchant_id", T.StringType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("geo", GEO),
        T.StructField("onboarded_on", T.DateType()),
    ]
)

PLACE_RISK_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("is_high_risk", T.IntegerType()),
        T.StructField("updated_on", T.DateType()),
    ]
)

SCORE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("transaction_amount", T.DoubleType()),
        T.StructField("fraud_score", T.DoubleType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

VERDICTS_SCHEMA = T.StructType(
    [
        T.StructField("verdict_id", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("verdict", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("decided_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

MODEL_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("candidate", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("split", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "txns": TXNS_SCHEMA,
    "customer_profiles": PROFILES_SCHEMA,
    "merchants": MERCHANTS_SCHEMA,
    "place_risk": PLACE_RISK_SCHEMA,
    "score_log": SCORE_LOG_SCHEMA,
    "verdicts": VERDICTS_SCHEMA,
    "payment_requests": REQUESTS_SCHEMA,
    "model_runs": MODEL_RUNS_SCHEMA,
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    configure(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headered CSV export of table ``name`` into the declared schema.

    Columns are matched by their header names, not by position, and cast to
    the declared types (a value that does not parse becomes NULL). Nested
    columns cannot live in CSV, so ``geo`` is read from ``lat`` and ``lon``
    columns and arrays from ``|``-separated text.
    """
    configure(spark)
    schema = SCHEMAS[name]
    df = spark.read.option("header", True).csv(path)
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StructType):
            parts = [F.col(s.name).try_cast(s.dataType).alias(s.name) for s in f.dataType.fields]
            all_null = None
            for s_ in f.dataType.fields:
                cond = F.col(s_.name).isNull()
                all_null = cond if all_null is None else all_null & cond
            cols.append(F.when(all_null, F.lit(None).cast(f.dataType)).otherwise(F.struct(*parts)).alias(f.name))
        elif isinstance(f.dataType, T.ArrayType):
            cols.append(F.split(F.col(f.name), r"\|").alias(f.name))
        else:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def latest_per_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """Keep one row per key: the first by ``order``.

    Planned as a keyed shuffle with a per-key limit; Spark pushes a partial
    group limit below the exchange, so repeated deliveries are dropped
    before they are shuffled.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_transactions(txns: DataFrame) -> DataFrame:
    """One row per ``transaction_id``: the copy with the latest ``ingested_at``.

    Copies with equal ``ingested_at`` are identical, so any one of them
    may stand for the transaction.
    """
    return latest_per_key(txns, "transaction_id", [F.col("ingested_at").desc()])


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated transaction table of ``data_dir``."""
    return dedup_transactions(load(spark, data_dir, "txns"))


def txn_checks() -> list[tuple[str, Column]]:
    """Validation checks of raw transactions, in the order they are reported."""
    return [
        ("amount", F.col("amount").isNotNull() & (F.col("amount") >= 0)),
        ("label", F.col("is_fraud").isin(0, 1)),
        ("time", F.col("timestamp") <= F.col("ingested_at")),
    ]


def validate_transactions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into valid rows and quarantined rows with a reason.

    A NULL check result counts as a failure. Valid rows carry ``geo``
    flattened to ``lat`` and ``lon``. Both outputs come from one
    projection, so the split costs no extra pass when both are written.
    """
    reason = F.lit(None).cast("string")
    for name, ok in reversed(txn_checks()):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(reason)
    tagged = raw.withColumn("_reason", reason)
    out_cols = [c for c in raw.columns if c != "geo"]
    idx = out_cols.index("narration") if "narration" in out_cols else len(out_cols)
    flat = (
        out_cols[:idx]
        + [F.col("geo.lat").alias("lat"), F.col("geo.lon").alias("lon")]
        + out_cols[idx:]
    )
    valid = tagged.where(F.col("_reason").isNull()).select(*flat)
    quarantine = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, quarantine


# Fields of a scoring request payload as delivered; numbers are typed so that
# a value sent as text (for example "1234.5 NGN") fails the type check.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("transaction_amount", T.DoubleType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("memo", T.StringType()),
    ]
)

PARSED_COLUMNS = [
    "request_id",
    "received_at",
    "transaction_id",
    "customer_id",
    "event_time",
    "transaction_amount",
    "merchant_id",
    "merchant_category",
    "device_id",
    "channel",
    "location",
    "memo",
]


def parse_requests(requests: DataFrame, json_col: str = "payload") -> DataFrame:
    """Parse JSON payloads into typed columns plus a ``reject_reason`` (NULL when valid).

    Works on batch and streaming frames alike: it is a pure projection.
    """
    # A variant keeps the JSON types, so text that looks like a number stays text. The parser ignores what
    # follows a value; inside a list, anything but white space there makes the text invalid.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(json_col), F.lit("]")))
    value = F.try_variant_get(listed, "$[0]", "variant")
    is_object = F.schema_of_variant(value).startswith("OBJECT") & F.try_variant_get(listed, "$[1]", "variant").isNull()

    def typed(name: str, kind: str) -> Column:
        number = kind != "string"
        found = F.try_variant_get(value, f"$.{name}", kind)
        if not number:
            return found
        return F.when(F.schema_of_variant(F.try_variant_get(value, f"$.{name}", "variant")).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), found)

    p = {f.name: typed(f.name, f.dataType.simpleString()) for f in PAYLOAD_SCHEMA.fields}
    ts_text = p["timestamp"]
    cid = p["customer_id"]
    customer = F.when(cid.rlike(r"^C[0-9]+\z"), F.substring(cid, 2, 400).try_cast("bigint"))
    event_time = F.try_to_timestamp(
        F.when(ts_text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"), ts_text), F.lit("yyyy-MM-dd'T'HH:mm:ss")
    )
    reason = (
        F.when(~F.coalesce(is_object, F.lit(False)), "not_json_object")
        .when(p["transaction_id"].isNull(), "transaction_id")
        .when(cid.isNull(), "customer_id_missing")
        .when(~cid.rlike(r"^C[0-9]+\z") | customer.isNull(), "customer_id")
        .when(event_time.isNull(), "timestamp")
        .when(p["transaction_amount"].isNull(), "transaction_amount")
    )
    return requests.select(
        "request_id",
        "received_at",
        F.col(json_col),
        p["transaction_id"].alias("transaction_id"),
        customer.alias("customer_id"),
        event_time.alias("event_time"),
        p["transaction_amount"].alias("transaction_amount"),
        p["merchant_id"].alias("merchant_id"),
        p["merchant_category"].alias("merchant_category"),
        p["device_id"].alias("device_id"),
        p["channel"].alias("channel"),
        p["location"].alias("location"),
        p["memo"].alias("memo"),
        reason.alias("reject_reason"),
    )


def split_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid parsed requests and the quarantine (request_id, received_at, payload, reason)."""
    parsed = parse_requests(requests)
    valid = parsed.where(F.col("reject_reason").isNull()).select(*PARSED_COLUMNS)
    bad = parsed.where(F.col("reject_reason").isNotNull()).select(
        "request_id", "received_at", "payload", F.col("reject_reason").alias("reason")
    )
    return valid, bad
