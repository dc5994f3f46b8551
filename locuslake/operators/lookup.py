"""Salted join between source rows and a variant-level lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Publishers use this for unnamed variants. It joins like any other key, but is heavily skewed.
PLACEHOLDER_KEY = "."
PLACEHOLDER_SALTS = 64


def join_lookup(df: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    """Inner or left equi-join `df` to `lookup`. Duplicate lookup keys produce one row per match.

    The lookup grows with the number of variants, so no broadcast is forced. Rows with a null or
    placeholder key are salted by effect size, source file and line (if present) and input
    partition, so even identical rows are spread out. Adaptive query execution splits any other
    skewed key.
    """
    is_placeholder = F.col(key) == PLACEHOLDER_KEY
    lineage_cols = [name for name in ("file_id", "line_no") if name in df.columns]
    hash_salt = F.pmod(
        F.xxhash64("beta", *lineage_cols, F.spark_partition_id()),
        F.lit(PLACEHOLDER_SALTS),
    )
    row_salt = F.when(F.col(key).isNull() | is_placeholder, hash_salt).otherwise(0)
    max_salt = F.when(is_placeholder, PLACEHOLDER_SALTS - 1).otherwise(0)
    salted_lookup = lookup.withColumn("salt", F.explode(F.sequence(F.lit(0), max_salt)))
    return (
        df.withColumn("salt", row_salt)
        .join(salted_lookup, [key, "salt"], how)
        .drop("salt")
    )
