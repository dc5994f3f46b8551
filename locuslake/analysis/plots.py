"""Aggregated and downsampled study data for Manhattan and QQ plots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.functions.numbers import floor_to, is_finite
from locuslake.operators.variants import aggregate_sites, summarize_sites
from locuslake.schema import POSITION_KEY, STUDY_KEY

QQ_PERMILLES = (100, 250, 500, 750, 900, 990, 999)
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def bin_signal(rows: DataFrame, width: int = 1_000_000) -> DataFrame:
    """Summarize sites per study, chromosome and fixed-width position bin, omitting empty bins."""
    binned = aggregate_sites(rows).withColumn(
        "bin_start", floor_to(F.col("pos"), width)
    )
    return summarize_sites(binned, [*STUDY_KEY, "chr", "bin_start"])


def thinned_sites(
    rows: DataFrame, notable_mlogp: float = 2.0, one_in: int = 20
) -> DataFrame:
    """Keep all sites at or above `notable_mlogp` and sample the rest at a rate of 1 / `one_in`.

    `weight` is the inverse sampling rate. Sampling uses a hash of the site, so it is deterministic
    and unsampled rows are dropped before the shuffle.
    """
    is_notable = F.col("mlogp") >= notable_mlogp
    is_sampled = F.pmod(F.xxhash64(*STUDY_KEY, *POSITION_KEY), F.lit(one_in)) == 0
    weight = F.when(is_notable, 1).otherwise(one_in)
    return aggregate_sites(rows.filter(is_notable | is_sampled)).withColumn(
        "weight", weight
    )


def compute_qq_quantiles(
    rows: DataFrame, permilles: Sequence[int] = QQ_PERMILLES
) -> DataFrame:
    """Compute each study's observed `mlogp` quantiles and those expected under the null hypothesis."""
    quantiles = F.percentile_approx(
        "mlogp", [permille / 1000 for permille in permilles], QUANTILE_ACCURACY
    )
    quantiles_by_permille = F.map_from_arrays(F.lit(list(permilles)), "quantiles")
    return (
        rows.filter(is_finite("mlogp"))
        .groupBy(*STUDY_KEY)
        .agg(F.count("*").alias("n_values"), quantiles.alias("quantiles"))
        .select(
            "*", F.explode(quantiles_by_permille).alias("permille", "observed_mlogp")
        )
        .withColumn("expected_mlogp", -F.log10(1 - F.col("permille") / 1000))
        .select(*STUDY_KEY, "permille", "n_values", "expected_mlogp", "observed_mlogp")
    )
