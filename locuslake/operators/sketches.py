"""One-permutation MinHash sketches (Li, Owen and Zhang, 2012), represented as DataFrames.

Values are hashed into a fixed number of buckets, and each bucket stores its minimum hash. A sketch
is built with a standard aggregation and merged by taking per-bucket minima. It depends only on the
set of distinct values, so duplicates and row order do not affect estimates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Small enough that a hash is exactly representable as a double and a sketch's sum fits a bigint.
_HASH_BITS = 40


def min_hash_sketch(
    df: DataFrame, group_cols: Sequence[str], column: str, n_buckets: int
) -> DataFrame:
    """Compute `least_hash` and `n_rows` per group and `bucket`. Null values go in a null bucket."""
    value_hash = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return (
        df.withColumn("value_hash", value_hash)
        .groupBy(*group_cols, F.pmod("value_hash", F.lit(n_buckets)).alias("bucket"))
        .agg(
            F.min(F.shiftrightunsigned("value_hash", 64 - _HASH_BITS)).alias(
                "least_hash"
            ),
            F.count("*").alias("n_rows"),
        )
    )


def estimated_distinct(n_buckets: int) -> Column:
    """Return an aggregate that estimates the distinct count from a sketch's rows.

    The relative error is about 1 / sqrt(n_buckets). The maximum-likelihood rate is the number of
    observed minima divided by the hash space known to be empty: all of each empty bucket, plus the
    range below each minimum.
    """
    n_filled = F.count("least_hash")
    space_below_minima = F.coalesce(F.sum("least_hash"), F.lit(0)) / float(
        1 << _HASH_BITS
    )
    return F.rint(
        n_buckets * n_filled / (n_buckets - n_filled + space_below_minima)
    ).cast("bigint")
