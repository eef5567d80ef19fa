"""Per-customer sequence features that survive a hot customer.

A plain ``Window.partitionBy("customer_id")`` sends all of one customer's
rows to one task. One payment agent can hold a large share of all rows, so
these building blocks split every customer's timeline into time buckets
(one day by default) and stitch the buckets together with small per-bucket
tables:

* ``previous_rows``: values of the k previous (or next) rows in order. Each
  bucket gets the last k rows of the buckets before it as context.
* ``prefix_sums``: running sums of weights in order. Each bucket adds the
  totals of the buckets before it.
* ``trailing_sums``: sums over the earlier rows inside a look-back of D,
  as a running sum now minus the running sum at ``t - D`` (a probe row).
  Sums of money run in decimals so the subtraction is exact.

A task then holds at most one bucket of one customer, whatever the size of
the customer. Per-bucket tables hold at most one row per customer and day.
Order is always ``(timestamp, transaction_id)``, so ties are broken the same
way everywhere.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyspark import StorageLevel

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Keep the narrow input of a sequence operator (memory, spilling to disk) for its branches.

    Sequence operators read their input in several branches (rows, probes,
    per-bucket totals); without this each branch would scan and
    de-duplicate the source again. A lost executor's blocks are recomputed
    from the lineage, which is only the scan and de-duplication.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def with_order(df: DataFrame, ts: str = "timestamp", cache: bool = True) -> DataFrame:
    """Add ``_t`` (microseconds since the epoch) used as the first order key, materialised once."""
    out = df.withColumn("_t", F.unix_micros(F.col(ts)))
    return materialize(out) if cache else out


def previous_rows(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    k: int = 1,
    order: Sequence[str] = ("_t", "transaction_id"),
    bucket_us: int = DAY_US,
    reverse: bool = False,
    prefix: str = "prev",
) -> DataFrame:
    """Add ``{prefix}{j}_{col}`` for j in 1..k: the value j rows earlier (or later with ``reverse``).

    The first order column must be a long (``_t``); the second a unique
    tie-break. Also adds ``{prefix}1__exists`` (1 when a row j=1 exists).
    NULL keys are kept and get no neighbours.
    """
    keys, cols = list(keys), list(cols)
    o1, o2 = order
    sign = -1 if reverse else 1
    base = df.withColumn("_o1", F.col(o1) * sign).withColumn("_o2", F.col(o2) * sign)
    base = base.withColumn("_b", F.floor(F.col("_o1") / F.lit(bucket_us)).cast("long"))
    part = keys + ["_b"]
    w_asc = Window.partitionBy(*part).orderBy("_o1", "_o2")
    w_desc = Window.partitionBy(*part).orderBy(F.col("_o1").desc(), F.col("_o2").desc())
    inner = base.withColumn("_rn", F.row_number().over(w_asc)).withColumn("_rd", F.row_number().over(w_desc))
    inner = inner.withColumn("_one", F.lit(1))
    for j in range(1, k + 1):
        for c in cols + ["_one"]:
            inner = inner.withColumn(f"_l{j}_{c}", F.lag(c, j).over(w_asc))
    packed = F.struct(F.col("_o1").alias("o1"), F.col("_o2").alias("o2"), *[F.col(c).alias(c) for c in cols])
    tail = (
        inner.where(F.col("_rd") <= k)
        .groupBy(*part)
        .agg(F.array_sort(F.collect_list(packed)).alias("_tail"))
    )
    wb = Window.partitionBy(*keys).orderBy("_b").rowsBetween(-k, -1)
    ctx = tail.withColumn("_ctx_parts", F.collect_list("_tail").over(wb))
    flat = F.array_sort(F.flatten("_ctx_parts"))
    ctx = ctx.select(
        *part,
        F.slice(flat, F.greatest(F.size(flat) - F.lit(k - 1), F.lit(1)), F.lit(k)).alias("_ctx"),
    )
    joined = inner.join(ctx, part, "left")
    out = joined
    for j in range(1, k + 1):
        # Rows before position j come from earlier buckets: element (j - rn + 1) from the end.
        idx = F.size("_ctx") - (F.lit(j) - F.col("_rn"))
        from_ctx = F.when(F.col("_ctx").isNotNull() & (idx >= 1), F.element_at("_ctx", idx.cast("int")))
        for c in cols:
            out = out.withColumn(
                f"{prefix}{j}_{c}",
                F.when(F.col("_rn") > j, F.col(f"_l{j}_{c}")).otherwise(from_ctx[c]),
            )
        out = out.withColumn(
            f"{prefix}{j}__exists",
            F.when(F.col("_rn") > j, F.lit(1)).otherwise(F.when(from_ctx.isNotNull(), 1).otherwise(0)),
        )
    drop = ["_o1", "_o2", "_b", "_rn", "_rd", "_one", "_ctx"] + [
        f"_l{j}_{c}" for j in range(1, k + 1) for c in cols + ["_one"]
    ]
    return out.drop(*drop)


def prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    weights: Mapping[str, Column],
    order: Sequence[str],
    bucket_us: int = DAY_US,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``{prefix}{name}``: the sum of the weight over rows at or before each row in ``order``.

    ``order`` must be unique within a key; its first column is the time in
    microseconds used for bucketing.
    """
    keys = list(keys)
    order = list(order)
    names = list(weights)
    base = df
    for n, w in weights.items():
        base = base.withColumn(f"_w_{n}", w)
    base = base.withColumn("_b", F.floor(F.col(order[0]) / F.lit(bucket_us)).cast("long"))
    part = keys + ["_b"]
    wi = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    for n in names:
        base = base.withColumn(f"_in_{n}", F.sum(f"_w_{n}").over(wi))
    totals = base.groupBy(*part).agg(*[F.sum(f"_w_{n}").alias(f"_bt_{n}") for n in names])
    wb = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, *[F.sum(f"_bt_{n}").over(wb).alias(f"_off_{n}") for n in names])
    out = base.join(offsets, part, "left")
    for n in names:
        zero = F.lit(0).cast(out.schema[f"_in_{n}"].dataType)
        out = out.withColumn(f"{prefix}{n}", F.col(f"_in_{n}") + F.coalesce(F.col(f"_off_{n}"), zero))
    return out.drop("_b", *[f"_w_{n}" for n in names], *[f"_in_{n}" for n in names], *[f"_off_{n}" for n in names])


def trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    weights: Mapping[str, Column],
    lookbacks: Mapping[str, int],
    id_col: str = "transaction_id",
    bucket_us: int = DAY_US,
) -> DataFrame:
    """Sums over each row's earlier rows (by ``(_t, id)``) with ``_t`` strictly after ``_t - D``.

    ``df`` must carry ``_t`` and the id column. Returns ``id_col`` plus
    ``before_{w}`` (all earlier rows) and ``{lookback}_{w}`` columns.
    Rows with a NULL key get NULL sums.
    """
    keys = list(keys)
    names = list(weights)
    real = df.select(
        *keys,
        F.col(id_col).alias("_owner"),
        F.col("_t").alias("_pt"),
        F.lit(1).alias("_phase"),
        F.lit(-1).alias("_probe"),
        *[w.alias(f"_v_{n}") for n, w in weights.items()],
    )
    # NULL weights count as zero so a running sum never turns NULL.
    real = real.select(
        *[c for c in real.columns if not c.startswith("_v_")],
        *[F.coalesce(F.col(f"_v_{n}"), F.lit(0).cast(real.schema[f"_v_{n}"].dataType)).alias(f"_v_{n}") for n in names],
    )
    parts = [real]
    for i, (lname, dur) in enumerate(lookbacks.items()):
        parts.append(
            df.select(
                *keys,
                F.col(id_col).alias("_owner"),
                (F.col("_t") - F.lit(dur)).alias("_pt"),
                F.lit(2).alias("_phase"),
                F.lit(i).alias("_probe"),
                *[F.lit(0).cast(real.schema[f"_v_{n}"].dataType).alias(f"_v_{n}") for n in names],
            )
        )
    events = parts[0]
    for p in parts[1:]:
        events = events.unionByName(p)
    for kname in keys:
        events = events.where(F.col(kname).isNotNull())
    summed = prefix_sums(
        events, keys, {n: F.col(f"_v_{n}") for n in names}, ["_pt", "_phase", "_owner"], bucket_us, prefix="_c_"
    )
    aggs = []
    for n in names:
        before = F.col(f"_c_{n}") - F.col(f"_v_{n}")
        aggs.append(F.sum(F.when(F.col("_probe") == -1, before)).alias(f"before_{n}"))
        for i, lname in enumerate(lookbacks):
            aggs.append(F.sum(F.when(F.col("_probe") == i, F.col(f"_c_{n}"))).alias(f"_upto_{lname}_{n}"))
    per_owner = summed.groupBy("_owner").agg(*aggs)
    cols = [F.col("_owner").alias(id_col)]
    for n in names:
        cols.append(F.col(f"before_{n}"))
        for lname in lookbacks:
            cols.append((F.col(f"before_{n}") - F.col(f"_upto_{lname}_{n}")).alias(f"{lname}_{n}"))
    return per_owner.select(*cols)


def sample_std(n: Column, s: Column, q: Column) -> Column:
    """Sample deviation from a count, an exact decimal sum and an exact decimal sum of squares.

    ``n * q - s * s`` is computed in decimals, so a constant series gives 0
    exactly and large means do not cancel away the spread.
    """
    nd = n.cast("decimal(20,0)")
    num = nd * q - s * s
    var = num.cast("double") / (n.cast("double") * (n.cast("double") - 1))
    return F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))


def money(c: str | Column) -> Column:
    """Amount as an exact two-decimal number for sums."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("decimal(20,2)")
