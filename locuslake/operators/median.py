"""Exact medians of groups too large for one task.

Spark's `median` holds all of a group's values in one buffer. This module instead builds a histogram
with map-side aggregation to find the bucket containing each middle value, then restricts the next
scan to that bucket. Two scans are usually enough, and individual values outside the final bucket
are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locuslake.workspace import freeze, _hint_broadcast_if_small

MAX_SORTED_VALUES = 1_000_000
_BUCKETS_PER_LOG_UNIT = 128
_BUCKETS_PER_RANGE = 4096


def _build_histogram(
    values: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    """Compute each bucket's `size`, `low` and `high` values, and count of values `before` it."""
    running_count = F.sum("size").over(Window.partitionBy(*keys).orderBy("bucket"))
    return (
        values.groupBy(*keys, bucket.alias("bucket"))
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn("before", running_count - F.col("size"))
    )


def _find_bucket_at_rank(histogram: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Select the bucket containing the target `rank`, and make the rank relative to that bucket."""
    return (
        histogram.withColumn("rank", F.col("rank") - F.col("before"))
        .filter(F.col("rank").between(1, F.col("size")))
        .select(*group_cols, "n_values", "side", "rank", "size", "low", "high")
    )


def _refine_ranges(
    values: DataFrame, ranges: DataFrame, group_cols: Sequence[str], limit: int
) -> DataFrame:
    """Re-bucket and narrow each range. Ranges of at most `limit` values get a bucket per value."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    linear_bucket = F.rint(F.try_divide(value - low, high - low) * _BUCKETS_PER_RANGE)
    bucket = F.when(F.col("size") <= limit, value).otherwise(linear_bucket)
    in_range = values.join(ranges, list(group_cols)).filter(value.between(low, high))
    return _find_bucket_at_rank(
        _build_histogram(in_range, [*group_cols, "n_values", "side", "rank"], bucket),
        group_cols,
    )


def exact_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    max_sorted: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Return `n_values` and the exact `median` per group. `value` must not be null or NaN."""
    values = df.select(*group_cols, value.alias("value"))
    log_bucket = F.rint(
        F.signum("value") * F.log1p(F.abs("value")) * _BUCKETS_PER_LOG_UNIT
    )
    middle_ranks = F.array(F.expr("(n_values + 1) div 2"), F.expr("n_values div 2 + 1"))
    ranges = _find_bucket_at_rank(
        _build_histogram(values, group_cols, log_bucket)
        .withColumn("n_values", F.sum("size").over(Window.partitionBy(*group_cols)))
        .select("*", F.posexplode(middle_ranks).alias("side", "rank")),
        group_cols,
    )
    converged = False
    while not converged:
        ranges = freeze(ranges)
        is_oversized = (F.col("size") > max_sorted) & (F.col("low") < F.col("high"))
        converged = ranges.filter(is_oversized).isEmpty()
        ranges = _refine_ranges(
            values, _hint_broadcast_if_small(ranges), group_cols, max_sorted
        )
    return ranges.groupBy(*group_cols, "n_values").agg(F.avg("low").alias("median"))
