"""Reconcile two copies of a study by comparing them as multisets over the ten standard columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locuslake.schema import PARTITION_KEY, STANDARD_COLUMNS


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left-sided equi-join, keeping the left side's join keys."""
    right_keys = {name: f"right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def compute_fingerprints(
    df: DataFrame, *extra_aggs: Column, by: Sequence[str] = PARTITION_KEY
) -> DataFrame:
    """Compute `n_rows`, an order-independent `fingerprint` and any `extra_aggs` per partition.

    A fingerprint consists of the row count and the sums of two 64-bit row hashes. The sums are
    partially aggregated map-side, so identical copies are detected without shuffling their rows.
    """
    # Spark's hash functions skip nulls, so also hash a bitmask of the null columns.
    null_mask = sum(
        F.col(name).isNull().cast("int") * (1 << bit)
        for bit, name in enumerate(STANDARD_COLUMNS)
    )
    hash_sums = (
        F.sum(
            F.xxhash64(F.lit(seed), null_mask, *STANDARD_COLUMNS).cast("decimal(20, 0)")
        )
        for seed in (1, 2)
    )
    fingerprint = _fingerprint(F.count("*"), *hash_sums).alias("fingerprint")
    return df.groupBy(*by).agg(F.count("*").alias("n_rows"), fingerprint, *extra_aggs)


def _fingerprint(n_rows: Column, first_sum: Column, second_sum: Column) -> Column:
    fields = (
        n_rows.alias("n_rows"),
        first_sum.alias("first_sum"),
        second_sum.alias("second_sum"),
    )
    return F.struct(*fields)


def merged_fingerprint(condition: Column) -> Column:
    """Return an aggregate that merges the fingerprints matching `condition` (null if none do)."""
    field_names = ("n_rows", "first_sum", "second_sum")
    sums = [
        F.sum(F.when(condition, F.col(f"fingerprint.{name}"))) for name in field_names
    ]
    return F.when(sums[0].isNotNull(), _fingerprint(*sums))


def count_unmatched_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count the rows on each side that have no one-to-one match on the other, per partition.

    The counts are `only_left` and `only_right`. Null equals null and NaN equals NaN.
    """
    columns = list(dict.fromkeys((*PARTITION_KEY, *STANDARD_COLUMNS)))
    signed_df = left.select(*columns, F.lit(1).alias("sign")).union(
        right.select(*columns, F.lit(-1))
    )
    count_diff = F.col("balance")
    return (
        signed_df.groupBy(*columns)
        .agg(F.sum("sign").alias("balance"))
        .groupBy(*PARTITION_KEY)
        .agg(
            F.sum(F.greatest(count_diff, F.lit(0))).alias("only_left"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("only_right"),
        )
    )
