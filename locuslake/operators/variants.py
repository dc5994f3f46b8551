"""Deduplicate to one row per study and site, or per study and variant, as input to most analyses.

Deduplication uses aggregations, so duplicates are combined map-side before the shuffle. Selecting
a row by struct comparison makes Spark use a sort-based aggregation. Those grouping keys start with
`pos`, which resolves nearly every comparison on the first column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locuslake.functions.numbers import (
    finite,
    has_effect,
    is_finite,
    is_proportion,
    is_significant,
)
from locuslake.schema import (
    POSITION_KEY,
    REPORTED_VARIANT_KEY,
    STANDARD_COLUMNS,
    STUDY_KEY,
    VARIANT_KEY,
)


def position_first(*columns: str) -> list[str]:
    return ["pos", *(name for name in columns if name != "pos")]


def nulls_last(*columns: str) -> list[Column]:
    """Return struct fields that sort by `columns` in ascending order, with nulls last."""
    return [field for name in columns for field in (F.col(name).isNull(), F.col(name))]


def filter_site_rows(df: DataFrame) -> DataFrame:
    """Keep rows that have a chromosome, a position and a finite `mlogp`."""
    return df.filter(
        F.col("chr").isNotNull() & F.col("pos").isNotNull() & is_finite("mlogp")
    )


def aggregate_sites(df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return the maximum finite `mlogp` for each study and position."""
    return (
        filter_site_rows(df)
        .groupBy(*STUDY_KEY, *POSITION_KEY, *extra_cols)
        .agg(F.max("mlogp").alias("mlogp"))
    )


def get_significant_sites(df: DataFrame) -> DataFrame:
    """Return the genome-wide significant sites. Other rows are filtered out during the scan."""
    return aggregate_sites(df.filter(is_significant()))


def strongest_position() -> Column:
    """Return an aggregate for the `pos` with the highest `mlogp`, breaking ties by lowest `pos`."""
    return F.min(F.struct(-F.col("mlogp"), "pos"))["pos"]


def summarize_sites(sites_df: DataFrame, region_cols: Sequence[str]) -> DataFrame:
    """Count the sites and significant hits in each region and find its most significant site.

    `region_cols` is ordered from coarsest to finest.
    """
    metrics = {
        "n_sites": F.count("*"),
        "n_hits": F.count_if(is_significant()),
        "best_mlogp": F.max("mlogp"),
        "best_pos": strongest_position(),
    }
    return (
        sites_df.groupBy(*reversed(region_cols))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(*region_cols, *metrics)
    )


def filter_variant_rows(df: DataFrame) -> DataFrame:
    """Keep rows that have a position and both alleles, and add `low_allele` and `high_allele`."""
    for name in REPORTED_VARIANT_KEY:
        df = df.filter(F.col(name).isNotNull())
    alleles = ("effect_allele", "other_allele")
    return df.withColumns(
        {"low_allele": F.least(*alleles), "high_allele": F.greatest(*alleles)}
    )


def orient_alleles(df: DataFrame) -> DataFrame:
    """Keep rows with two distinct alleles, and add the effect `b` and `frequency` of `high_allele`.

    Strands are never flipped. `frequency` is null unless `eaf` is a valid proportion.
    """
    is_oriented = F.col("effect_allele") > F.col("other_allele")
    eaf = F.when(is_proportion("eaf"), F.col("eaf"))
    return (
        filter_variant_rows(df)
        .filter(F.col("effect_allele") != F.col("other_allele"))
        .withColumns(
            {
                "b": F.when(is_oriented, F.col("beta")).otherwise(0.0 - F.col("beta")),
                "frequency": F.when(is_oriented, eaf).otherwise(1.0 - eaf),
            }
        )
    )


def _select_most_precise(
    df: DataFrame, extra_cols: Sequence[str], order: list[Column | str]
) -> DataFrame:
    return (
        orient_alleles(df.filter(has_effect()))
        .groupBy(position_first(*VARIANT_KEY, *STUDY_KEY, *extra_cols))
        .agg(F.min(F.struct(*order)).alias("kept"))
    )


def aligned_effects(df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return `b` and `se` per study and variant from the row with the lowest `se`, then lowest `b`.

    `extra_cols` are passed through to the output and must be constant within a study.
    """
    deduped_df = _select_most_precise(df, extra_cols, ["se", "b"])
    return deduped_df.select(*STUDY_KEY, *extra_cols, *VARIANT_KEY, "kept.b", "kept.se")


def aligned_associations(df: DataFrame) -> DataFrame:
    """Return `aligned_effects` plus `frequency`, breaking remaining ties by lowest `frequency`."""
    deduped_df = _select_most_precise(df, (), ["se", "b", *nulls_last("frequency")])
    return deduped_df.select(
        *STUDY_KEY, *VARIANT_KEY, "kept.b", "kept.se", "kept.frequency"
    )


def deduplicate(df: DataFrame) -> DataFrame:
    """Keep the row with the highest finite `mlogp` per study and reported variant.

    `n_copies` is the number of rows before deduplication.
    """
    sort_key = F.struct(
        *nulls_last("weakness", "se", "beta", "pval", "eaf", "snp", "mlogp")
    )
    return (
        filter_variant_rows(df)
        .withColumn("weakness", -finite("mlogp"))
        .groupBy(position_first(*REPORTED_VARIANT_KEY, *STUDY_KEY))
        .agg(F.min(sort_key).alias("kept"), F.count("*").alias("n_copies"))
        .select(*STUDY_KEY, *REPORTED_VARIANT_KEY, "kept.*", "n_copies")
        .select(*STUDY_KEY, *STANDARD_COLUMNS, "n_copies")
    )
