"""Per-transaction features.

Operators take the deduplicated transaction table and return a narrow
frame keyed by ``transaction_id`` (plus ``customer_id``), so callers join
only the features they need. Sequence features use the bucketed building
blocks of ``riskloom.operators.sequence`` and never put one customer's
whole history into one task. Per-customer aggregates are joined back on
``customer_id``; with adaptive execution a hot customer's partition is split
by the skew-join rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import (
    day_name,
    flag,
    haversine_km,
    hour_of_day,
    label_key,
    month_label,
    night_flag,
    time_of_day,
    weekday,
    weekend_flag,
)
from riskloom.operators.sequence import (
    DAY_US,
    HOUR_US,
    MINUTE_US,
    money,
    prefix_sums,
    previous_rows,
    sample_std,
    trailing_sums,
    with_order,
)

KEY = ["transaction_id", "customer_id"]


def time_parts(t: DataFrame) -> DataFrame:
    """Calendar and time-of-day features; night is hours 0-5, late night 23-5."""
    return t.select(
        "transaction_id",
        hour_of_day("timestamp").alias("hour_of_day"),
        weekday("timestamp").alias("weekday"),
        day_name("timestamp").alias("day_name"),
        F.to_date("timestamp").alias("txn_date"),
        month_label("timestamp").alias("txn_month"),
        night_flag("timestamp", 0, 5).alias("is_night"),
        night_flag("timestamp", 23, 5).alias("is_night_late"),
        weekend_flag("timestamp").alias("is_weekend"),
        time_of_day("timestamp").alias("time_of_day"),
    )


def amount_profile(t: DataFrame) -> DataFrame:
    """Per customer: mean and sample deviation of non-null amounts (0 for one value)."""
    return t.groupBy("customer_id").agg(
        F.avg("amount").alias("avg_amount"),
        F.when(F.count("amount") == 1, F.lit(0.0)).otherwise(F.stddev_samp("amount")).alias("std_amount"),
    )


def amount_deviation(t: DataFrame, k: float = 3.0, eps: float = 1e-6) -> DataFrame:
    prof = amount_profile(t)
    j = t.select(*KEY, "amount").join(prof, "customer_id", "left")
    dev = F.abs(F.col("amount") - F.col("avg_amount")) > k * F.col("std_amount")
    return j.select(
        *KEY,
        F.log1p("amount").alias("amount_log"),
        "avg_amount",
        "std_amount",
        (F.col("amount") / (F.col("avg_amount") + F.lit(eps))).alias("amount_to_avg_ratio"),
        flag(dev).alias("is_high_deviation"),
    )


def attach_profile(t: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join stored customer attributes; ``is_home`` compares trimmed, lower-cased places."""
    p = profiles.select("customer_id", "income", "spending_ratio", "home_location")
    j = t.select(*KEY, "amount", "location").join(p, "customer_id", "left")
    a, b = label_key("location"), label_key("home_location")
    return j.select(
        *KEY,
        "amount",
        "income",
        "spending_ratio",
        "home_location",
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("int")).when(a == b, 1).otherwise(0).alias("is_home"),
    )


def attach_place_risk(t: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join a small place lookup (already size-checked by the caller)."""
    look = lookup.select(label_key("location").alias("place_key"), F.col("risk_score").alias("place_risk_score"), "is_high_risk")
    j = t.select("transaction_id", label_key("location").alias("place_key")).join(look, "place_key", "left")
    return j.select("transaction_id", "place_key", "place_risk_score", F.coalesce("is_high_risk", F.lit(0)).alias("is_high_risk"))


def sequence_changes(t: DataFrame) -> DataFrame:
    """Device, place and merchant changes against the customer's previous row."""
    o = with_order(t.select(*KEY, "timestamp", "device_id", "location", "merchant_id"))
    p = previous_rows(o, ["customer_id"], ["device_id", "location", "merchant_id"], k=1)
    first = F.col("prev1__exists") == 0
    return p.select(
        *KEY,
        flag(first | ~F.col("device_id").eqNullSafe(F.col("prev1_device_id"))).alias("is_new_device"),
        flag(first | ~F.col("location").eqNullSafe(F.col("prev1_location"))).alias("is_new_location"),
        flag(~first & F.col("merchant_id").eqNullSafe(F.col("prev1_merchant_id"))).alias("same_merchant"),
        flag(~first & F.col("location").eqNullSafe(F.col("prev1_location"))).alias("same_location"),
    )


def first_seen(t: DataFrame) -> DataFrame:
    """Never-seen device and place, and already-known merchant, per customer.

    The first row of each (customer, value) pair is found by an aggregation
    (combined before the shuffle) and matched back by transaction id, which
    is unique, so a hot pair never lands in one join partition.
    """

    def firsts(value: Column, name: str) -> DataFrame:
        pairs = t.select("customer_id", value.alias("v"), F.unix_micros("timestamp").alias("_t"), "transaction_id")
        pairs = pairs.where(F.col("v").isNotNull())
        return (
            pairs.groupBy("customer_id", "v")
            .agg(F.min(F.struct("_t", "transaction_id")).alias("m"))
            .select(F.col("m.transaction_id").alias("transaction_id"), F.lit(1).alias(name))
        )

    base = t.select(*KEY, "device_id", "location", "merchant_id")
    j = (
        base.join(firsts(F.col("device_id"), "_fd"), "transaction_id", "left")
        .join(firsts(label_key("location"), "_fl"), "transaction_id", "left")
        .join(firsts(F.col("merchant_id"), "_fm"), "transaction_id", "left")
    )
    return j.select(
        *KEY,
        flag(F.col("device_id").isNotNull() & F.col("_fd").isNotNull()).alias("device_first_seen"),
        flag(F.col("location").isNotNull() & F.col("_fl").isNotNull()).alias("location_first_seen"),
        flag(F.col("merchant_id").isNotNull() & F.col("_fm").isNull()).alias("merchant_known"),
    )


def rolling_counts(t: DataFrame, days: dict[str, int] | None = None) -> DataFrame:
    """Earlier rows of the customer with timestamp strictly after ``t - D`` for each look-back."""
    days = days or {"txns_last_1d": 1, "txns_last_7d": 7, "txns_last_30d": 30}
    o = with_order(t.select(*KEY, "timestamp"))
    sums = trailing_sums(o, ["customer_id"], {"n": F.lit(1).cast("long")}, {k: d * DAY_US for k, d in days.items()})
    return o.select(*KEY).join(sums, "transaction_id", "left").select(
        *KEY, *[F.col(f"{k}_n").cast("long").alias(k) for k in days]
    )


def moving_avg_rows(t: DataFrame, n: int = 7, eps: float = 1e-6) -> DataFrame:
    """Mean of non-null amounts over the current and ``n - 1`` previous rows."""
    o = with_order(t.select(*KEY, "timestamp", "amount"))
    p = previous_rows(o, ["customer_id"], ["amount"], k=n - 1)
    vals = [F.col("amount")] + [F.col(f"prev{j}_amount") for j in range(1, n)]
    total = sum((F.coalesce(v, F.lit(0.0)) for v in vals[1:]), F.coalesce(vals[0], F.lit(0.0)))
    cnt = sum((flag(v.isNotNull()) for v in vals[1:]), flag(vals[0].isNotNull()))
    avg = F.when(cnt > 0, total / cnt)
    return p.select(*KEY, avg.alias("avg_last_7_rows"), (F.col("amount") / (avg + F.lit(eps))).alias("amount_ratio"))


def short_gap_count(t: DataFrame, seconds: int = 86_400) -> DataFrame:
    """Running count of gaps under ``seconds`` between consecutive rows; never resets."""
    o = with_order(t.select(*KEY, "timestamp"))
    p = previous_rows(o, ["customer_id"], ["_t"], k=1)
    short = flag((F.col("prev1__exists") == 1) & ((F.col("_t") - F.col("prev1__t")) < seconds * 1_000_000))
    s = prefix_sums(p.withColumn("_short", short.cast("long")), ["customer_id"], {"g": F.col("_short")}, ["_t", "transaction_id"])
    return s.select(*KEY, F.col("cum_g").cast("long").alias("short_gaps"))


def trailing_stats(t: DataFrame, days: int = 7) -> DataFrame:
    """Mean and deviation of amount, mean hour, and amount minus mean over the previous ``days``."""
    o = with_order(t.select(*KEY, "timestamp", "amount"))
    w = {
        "rows": F.lit(1).cast("long"),
        "na": flag(F.col("amount").isNotNull()).cast("long"),
        "s": money("amount"),
        "q": money("amount") * money("amount"),
        "h": F.hour("timestamp").cast("long"),
    }
    sums = trailing_sums(o, ["customer_id"], w, {"d": days * DAY_US})
    j = o.join(sums, "transaction_id", "left")
    avg = F.when(F.col("d_na") > 0, F.col("d_s").cast("double") / F.col("d_na"))
    return j.select(
        *KEY,
        avg.alias("avg_amount_7d"),
        sample_std(F.col("d_na"), F.col("d_s"), F.col("d_q")).alias("std_amount_7d"),
        F.when(F.col("d_rows") > 0, F.col("d_h") / F.col("d_rows")).alias("avg_hour_7d"),
        (F.col("amount") - avg).alias("amount_minus_avg"),
    )


def trailing_distinct(t: DataFrame, days: int = 30) -> DataFrame:
    """Distinct devices and places in the row's window: itself and earlier rows after ``t - D``.

    Each occurrence of a value covers the rows from itself up to the value's
    next occurrence or until it ages out, whichever comes first. The count
    at a row is a running sum of +1 (occurrence) and -1 (end of cover)
    events, so no window ever holds a set of values.
    """
    dur = days * DAY_US
    o = with_order(t.select(*KEY, "timestamp", "device_id", label_key("location").alias("place")))
    rows = o.select(
        "customer_id",
        F.col("_t").alias("_pt"),
        F.lit(1).alias("_phase"),
        F.col("transaction_id").alias("_oid"),
        F.lit(1).alias("_sub"),
        flag(F.col("device_id").isNotNull()).cast("long").alias("dv"),
        flag(F.col("place").isNotNull()).cast("long").alias("pv"),
        F.lit(True).alias("_probe"),
    )
    ends = []
    for col, wname, other in (("device_id", "dv", "pv"), ("place", "pv", "dv")):
        occ = o.where(F.col(col).isNotNull()).select("customer_id", col, "_t", "transaction_id")
        nxt = previous_rows(occ, ["customer_id", col], ["_t", "transaction_id"], k=1, reverse=True, prefix="next")
        expire = F.col("_t") + F.lit(dur)
        by_next = (F.col("next1__exists") == 1) & (F.col("next1__t") < expire)
        ends.append(
            nxt.select(
                "customer_id",
                F.when(by_next, F.col("next1__t")).otherwise(expire).alias("_pt"),
                F.when(by_next, F.lit(1)).otherwise(F.lit(0)).alias("_phase"),
                F.when(by_next, F.col("next1_transaction_id")).otherwise(F.col("transaction_id")).alias("_oid"),
                F.lit(0).alias("_sub"),
                F.lit(-1).cast("long").alias(wname),
                F.lit(0).cast("long").alias(other),
                F.lit(False).alias("_probe"),
            )
        )
    events = rows.unionByName(ends[0]).unionByName(ends[1])
    s = prefix_sums(events, ["customer_id"], {"d": F.col("dv"), "p": F.col("pv")}, ["_pt", "_phase", "_oid", "_sub"])
    counts = s.where("_probe").select(
        F.col("_oid").alias("transaction_id"), F.col("cum_d").alias("devices_30d"), F.col("cum_p").alias("locations_30d")
    )
    return o.select(*KEY).join(counts, "transaction_id", "left")


def time_since_last(t: DataFrame) -> DataFrame:
    o = with_order(t.select(*KEY, "timestamp"))
    p = previous_rows(o, ["customer_id"], ["_t"], k=1)
    secs = F.when(F.col("prev1__exists") == 1, F.floor((F.col("_t") - F.col("prev1__t")) / 1_000_000)).cast("long")
    return p.select(*KEY, secs.alias("seconds_since_last"), (secs / 3600.0).alias("hours_since_last"))


def entity_velocity(t: DataFrame, hours: int = 1) -> DataFrame:
    """Earlier rows of the same merchant (and device) within the last ``hours``; hour buckets."""
    o = with_order(t.select("transaction_id", "timestamp", "merchant_id", "device_id"))
    look = {"h": hours * HOUR_US}
    m = trailing_sums(o, ["merchant_id"], {"n": F.lit(1).cast("long")}, look, bucket_us=HOUR_US)
    d = trailing_sums(o, ["device_id"], {"n": F.lit(1).cast("long")}, look, bucket_us=HOUR_US)
    return (
        o.select("transaction_id")
        .join(m.select("transaction_id", F.col("h_n").cast("long").alias("merchant_velocity")), "transaction_id", "left")
        .join(d.select("transaction_id", F.col("h_n").cast("long").alias("device_velocity")), "transaction_id", "left")
    )


def history_age(t: DataFrame) -> DataFrame:
    first = t.groupBy("customer_id").agg(F.min(F.to_date("timestamp")).alias("_first"))
    return t.select(*KEY, "timestamp").join(first, "customer_id").select(
        *KEY, F.datediff(F.to_date("timestamp"), "_first").cast("int").alias("history_age_days")
    )


def amount_is_unusual(t: DataFrame, k: float = 3.0) -> DataFrame:
    """Amount beyond ``k`` deviations of the customer's earlier amounts only."""
    o = with_order(t.select(*KEY, "timestamp", "amount"))
    w = {"na": flag(F.col("amount").isNotNull()).cast("long"), "s": money("amount"), "q": money("amount") * money("amount")}
    sums = trailing_sums(o, ["customer_id"], w, {})
    j = o.join(sums, "transaction_id", "left")
    mean = F.when(F.col("before_na") > 0, F.col("before_s").cast("double") / F.col("before_na"))
    std = sample_std(F.col("before_na"), F.col("before_s"), F.col("before_q"))
    unusual = F.col("amount").isNotNull() & std.isNotNull() & (F.abs(F.col("amount") - mean) > k * std)
    return j.select(*KEY, mean.alias("prior_mean"), std.alias("prior_std"), flag(unusual).alias("amount_is_unusual"))


BANDS = ["Night", "Morning", "Afternoon", "Evening"]


def unusual_time(t: DataFrame, min_history: int = 5, share: float = 0.10) -> DataFrame:
    """Row in a time-of-day band holding under ``share`` of the customer's earlier rows."""
    o = with_order(t.select(*KEY, "timestamp")).withColumn("time_band", time_of_day("timestamp"))
    w = {"rows": F.lit(1).cast("long")}
    for b in BANDS:
        w[b] = flag(F.col("time_band") == b).cast("long")
    sums = trailing_sums(o, ["customer_id"], w, {})
    j = o.join(sums, "transaction_id", "left")
    in_band = F.coalesce(*[F.when(F.col("time_band") == b, F.col(f"before_{b}")) for b in BANDS])
    band_share = F.when(F.col("before_rows") > 0, in_band / F.col("before_rows"))
    return j.select(
        *KEY,
        "time_band",
        F.col("before_rows").cast("long").alias("prior_rows"),
        band_share.alias("band_share"),
        flag((F.col("before_rows") >= min_history) & (band_share < share)).alias("unusual_time"),
    )


def rapid_fire(t: DataFrame, n: int = 2, minutes: int = 10) -> DataFrame:
    o = with_order(t.select(*KEY, "timestamp"))
    p = previous_rows(o, ["customer_id"], ["_t"], k=n - 1)
    prev_t = F.col(f"prev{n - 1}__t")
    rapid = flag((F.col(f"prev{n - 1}__exists") == 1) & (F.col("_t") - prev_t <= minutes * MINUTE_US))
    sums = trailing_sums(o, ["customer_id"], {"n": F.lit(1).cast("long")}, {"m": minutes * MINUTE_US}, bucket_us=HOUR_US)
    return p.select(*KEY, rapid.alias("rapid_fire")).join(sums.select("transaction_id", F.col("m_n").cast("long").alias("rows_last_10m")), "transaction_id", "left").select(
        *KEY, "rows_last_10m", "rapid_fire"
    )


def geo_distance(t: DataFrame, profiles: DataFrame) -> DataFrame:
    o = with_order(t.select(*KEY, "timestamp", F.col("geo.lat").alias("lat"), F.col("geo.lon").alias("lon")))
    p = previous_rows(o, ["customer_id"], ["lat", "lon"], k=1)
    home = profiles.select("customer_id", F.col("home_geo.lat").alias("hlat"), F.col("home_geo.lon").alias("hlon"))
    j = p.join(home, "customer_id", "left")
    return j.select(
        *KEY,
        haversine_km(F.col("prev1_lat"), F.col("prev1_lon"), F.col("lat"), F.col("lon")).alias("km_from_previous"),
        haversine_km(F.col("lat"), F.col("lon"), F.col("hlat"), F.col("hlon")).alias("km_from_home"),
    )


def rule_risk(t: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rule-based risk score and the names of the rules that fired, in a fixed order."""
    changes = sequence_changes(t).select("transaction_id", "is_new_device")
    p = profiles.select(
        "customer_id",
        "income",
        "home_location",
        F.transform("preferred_categories", lambda c: F.lower(F.trim(c))).alias("_pref"),
    )
    j = t.select("transaction_id", "customer_id", "amount", "location", "merchant_category", "timestamp").join(
        p, "customer_id", "left"
    ).join(changes, "transaction_id")
    cat = label_key("merchant_category")
    rules = [
        ("high_amount", 0.20, F.col("amount") > 0.8 * F.col("income")),
        ("away_from_home", 0.15, label_key("location") != label_key("home_location")),
        ("device_change", 0.10, F.col("is_new_device") == 1),
        ("night", 0.10, F.hour("timestamp") < 5),
        ("unusual_category", 0.10, cat.isNotNull() & F.col("_pref").isNotNull() & ~F.array_contains("_pref", cat)),
    ]
    score = F.lit(0.02)
    for _, w, cond in rules:
        score = score + F.when(F.coalesce(cond, F.lit(False)), F.lit(w)).otherwise(F.lit(0.0))
    names = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(n)) for n, _, cond in rules])
    return j.select("transaction_id", score.alias("risk_score"), F.array_join(names, ",").alias("rules_fired"))
