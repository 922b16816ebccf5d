"""Order-dependent measures within a key that stay balanced under skew.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to
one task. When one account carries a tenth of all transactions, that task
sorts a tenth of the data alone. The operators here split each key by a
*bucket* column that never decreases along the order (the hour of a
timestamp, a magnitude class of an amount), compute each measure locally
within ``(key, bucket)``, and then carry what earlier buckets of the same
key contribute (row counts, running sums, the last row) through a small
per-(key, bucket) table. A hot key is thus spread over as many tasks as
it has buckets, and the per-key carry is a window over bucket totals, not
over rows.

Buckets are plain functions of the row, so every recomputation (after a
lost executor, or in each branch of the plan) assigns rows identically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def hour_bucket(ts: Column) -> Column:
    """Bucket for a timestamp order: its hour."""
    return F.date_trunc("hour", ts)


def month_bucket(ts: Column) -> Column:
    """Bucket for a timestamp order over years: its month, so a usual key has few buckets."""
    return F.date_trunc("month", ts)


def magnitude_bucket(x: Column, steps_per_e: int = 100) -> Column:
    """Bucket for a numeric order: a signed log-scale class, monotone in ``x``.

    With 100 steps per e-fold a class spans about 1% of the value, so even
    a dense band of one hot account is spread over many classes.
    """
    level = F.floor(F.log1p(F.abs(x)) * steps_per_e)
    return F.signum(x) * level


def rank_and_running_sum(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    bucket: Column,
    value: str | None = None,
    rank_col: str = "row_in_key",
    sum_col: str = "running_sum",
) -> DataFrame:
    """Add the 1-based row number of each row within its key under ``order``
    and, when ``value`` is given, the running sum of ``value`` up to and
    including the row.

    ``bucket`` must never decrease along ``order`` within a key, and
    ``order`` must make rows unique within a key (add a tie-breaking id)
    for the numbering to be deterministic.
    """
    rows = df.withColumn(BUCKET, bucket)
    local = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    measures = {rank_col: F.row_number().over(local)}
    if value is not None:
        measures[sum_col] = F.sum(value).over(local.rowsBetween(Window.unboundedPreceding, 0))
    numbered = rows.withColumns(measures)

    totals = [F.count(F.lit(1)).alias("_n")]
    if value is not None:
        totals.append(F.sum(value).alias("_s"))
    per_bucket = rows.groupBy(*keys, BUCKET).agg(*totals)
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = {"_n_before": F.coalesce(F.sum("_n").over(before), F.lit(0))}
    if value is not None:
        offsets["_s_before"] = F.sum("_s").over(before)
    per_bucket = per_bucket.withColumns(offsets).drop("_n", "_s")

    out = numbered.join(per_bucket, [*keys, BUCKET])
    adjusted = {rank_col: F.col(rank_col) + F.col("_n_before")}
    if value is not None:
        adjusted[sum_col] = F.when(F.col("_s_before").isNull(), F.col(sum_col)).otherwise(
            F.coalesce(F.col(sum_col), F.lit(0)) + F.col("_s_before")
        )
    return out.withColumns(adjusted).drop(BUCKET, "_n_before", "_s_before")


def previous_value(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    bucket: Column,
    value: str,
    out_col: str = "previous",
) -> DataFrame:
    """Add ``value`` of the row just before each row within its key.

    The first row of a bucket takes the last row of the nearest earlier
    bucket of the same key; the first row of a key gets NULL.
    """
    rows = df.withColumn(BUCKET, bucket)
    local = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    with_lag = rows.withColumns(
        {out_col: F.lag(value).over(local), "_first": F.row_number().over(local) == 1}
    )
    last = rows.groupBy(*keys, BUCKET).agg(
        F.max_by(F.col(value), F.struct(*order)).alias("_last")
    )
    prior = Window.partitionBy(*keys).orderBy(BUCKET)
    carry = last.withColumn("_carry", F.lag("_last").over(prior)).drop("_last")
    joined = with_lag.join(carry, [*keys, BUCKET])
    return joined.withColumn(
        out_col, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(out_col))
    ).drop(BUCKET, "_first", "_carry")
