"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day names, Monday first (weekday 0 is Monday).
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

EARTH_RADIUS_KM = 6371.0


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_key(c: str | Column) -> Column:
    """Trimmed, lower-cased label used to compare places and categories."""
    return F.lower(F.trim(col_(c)))


def normalized_label(c: str | Column) -> Column:
    """Trim, lower-case and collapse inner white space; an empty result is NULL."""
    cleaned = F.regexp_replace(F.lower(col_(c)), r"^\s+|\s+$", "")
    cleaned = F.regexp_replace(cleaned, r"\s+", " ")
    return F.when(cleaned == "", F.lit(None)).otherwise(cleaned)


def hour_of_day(ts: str | Column = "timestamp") -> Column:
    return F.hour(col_(ts)).cast("int")


def weekday(ts: str | Column = "timestamp") -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(col_(ts)).cast("int")


def day_name(ts: str | Column = "timestamp") -> Column:
    return F.date_format(col_(ts), "EEEE")


def month_label(ts: str | Column = "timestamp") -> Column:
    return F.date_format(col_(ts), "yyyy-MM")


def hour_in_range(hour: Column, first: int, last: int) -> Column:
    """1 when ``hour`` lies in the inclusive range, which may wrap midnight."""
    if first <= last:
        cond = (hour >= first) & (hour <= last)
    else:
        cond = (hour >= first) | (hour <= last)
    return F.when(cond, 1).otherwise(0).cast("int")


def night_flag(ts: str | Column = "timestamp", first: int = 0, last: int = 5) -> Column:
    return hour_in_range(hour_of_day(ts), first, last)


def weekend_flag(ts: str | Column = "timestamp") -> Column:
    return F.when(weekday(ts) >= 5, 1).otherwise(0).cast("int")


def time_of_day(ts: str | Column = "timestamp") -> Column:
    """Six-hour bands from midnight: Night, Morning, Afternoon, Evening."""
    h = hour_of_day(ts)
    return (
        F.when(h < 6, "Night").when(h < 12, "Morning").when(h < 18, "Afternoon").otherwise("Evening")
    )


def log1p_amount(c: str | Column = "amount") -> Column:
    return F.log1p(col_(c))


def ratio_to(c: str | Column, mean: str | Column, eps: float = 1e-6) -> Column:
    return col_(c) / (col_(mean) + F.lit(eps))


def risk_level(score: str | Column, high: float = 0.8, medium: float = 0.5) -> Column:
    s = col_(score)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s > high, "High")
        .when(s > medium, "Medium")
        .otherwise("Low")
    )


def decision(score: str | Column, threshold: float = 0.7) -> Column:
    s = col_(score)
    return F.when(s.isNull(), F.lit(None).cast("int")).when(s > threshold, 1).otherwise(0)


def flag(cond: Column) -> Column:
    """A boolean condition as a non-null 0/1 integer (NULL counts as false)."""
    return F.when(cond, 1).otherwise(0).cast("int")


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in kilometres; NULL when any coordinate is NULL."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def safe_div(num: Column, den: Column, default=None) -> Column:
    """``num / den`` that gives ``default`` (NULL unless given) on a zero or NULL denominator."""
    out = F.try_divide(num.cast("double"), den.cast("double"))
    return out if default is None else F.coalesce(out, F.lit(default).cast("double"))


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when values differ, NULL versus a value differing and NULL versus NULL equal."""
    return ~a.eqNullSafe(b)
