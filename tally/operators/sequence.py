"""Sequential logic over a key's rows in time order, split into time buckets.

A window over all rows of one key puts the whole group in one task. When one key can
hold a large share of the rows, these helpers work in two levels instead: the window
runs within (key, bucket), where a bucket is a span of time, and a small per-bucket
summary (one row per key and bucket) carries values from earlier buckets. Rows of a
hot key are spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_value(
    df: DataFrame, keys: Sequence[str], bucket: Column, order: str, value: str, name: str
) -> DataFrame:
    """Add `name`: `value` of the nearest earlier row (by `order`, ties not expected) of
    the same key whose `value` is not NULL."""
    keys = list(keys)
    b = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_prev_in", F.last(value, ignorenulls=True).over(within))
    # Every bucket gets a summary row, NULL when none of its values is set.
    last_of_bucket = b.groupBy(*keys, "_bucket").agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias("_last")
    )
    across = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_of_bucket.withColumn("_carried", F.last("_last", ignorenulls=True).over(across)).drop("_last")
    return (
        b.join(carried, [*keys, "_bucket"], "left")
        .withColumn(name, F.coalesce("_prev_in", "_carried"))
        .drop("_bucket", "_prev_in", "_carried")
    )


def max_of_strictly_earlier(
    df: DataFrame, keys: Sequence[str], bucket: Column, order: str, value: str, name: str
) -> DataFrame:
    """Add `name`: the maximum `value` over rows of the same key whose `order` is
    strictly smaller. `bucket` must be a non-decreasing function of `order`."""
    keys = list(keys)
    b = df.withColumn("_bucket", bucket)
    within = F.expr(
        f"max({value}) OVER (PARTITION BY {', '.join(keys)}, _bucket ORDER BY {order} "
        "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"
    )
    b = b.withColumn("_max_in", within)
    bucket_max = b.groupBy(*keys, "_bucket").agg(F.max(value).alias("_bmax"))
    across = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = bucket_max.withColumn("_carried", F.max("_bmax").over(across)).drop("_bmax")
    return (
        b.join(carried, [*keys, "_bucket"], "left")
        .withColumn(name, F.greatest("_max_in", "_carried"))
        .drop("_bucket", "_max_in", "_carried")
    )


def next_value(
    df: DataFrame, keys: Sequence[str], bucket: Column, order: str, value: str, name: str
) -> DataFrame:
    """Add `name`: `value` of the next row (by `order`) of the same key, NULL for the
    last. `bucket` must be a non-decreasing function of `order`."""
    keys = list(keys)
    b = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(*keys, "_bucket").orderBy(order)
    b = b.withColumn("_next_in", F.lead(value).over(within))
    first_of_bucket = b.groupBy(*keys, "_bucket").agg(F.min_by(value, order).alias("_first"))
    later = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(1, Window.unboundedFollowing)
    carried = first_of_bucket.withColumn("_carried", F.first("_first", ignorenulls=True).over(later)).drop("_first")
    # Only the last row of a bucket takes the next bucket's first value.
    return (
        b.join(carried, [*keys, "_bucket"], "left")
        .withColumn(name, F.when(F.col("_next_in").isNotNull(), F.col("_next_in")).otherwise(F.col("_carried")))
        .drop("_bucket", "_next_in", "_carried")
    )


def running_sum(
    df: DataFrame, keys: Sequence[str], bucket: Column, order: str, value: str, name: str
) -> DataFrame:
    """Add `name`: the sum of `value` (NULLs skipped) over the key's rows up to and
    including this one in `order` (rows with equal `order` are not expected).
    `bucket` must be a non-decreasing function of `order`."""
    keys = list(keys)
    b = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("_sum_in", F.sum(value).over(within))
    totals = b.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_bsum"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.withColumn("_carried", F.sum("_bsum").over(before)).drop("_bsum")
    return (
        b.join(carried, [*keys, "_bucket"], "left")
        .withColumn(name, F.coalesce("_sum_in", F.lit(0)) + F.coalesce("_carried", F.lit(0)))
        .drop("_bucket", "_sum_in", "_carried")
    )
