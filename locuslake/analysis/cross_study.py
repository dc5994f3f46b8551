"""Cross-study analyses of aligned effects: replication, meta-analysis and causal estimates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locuslake.analysis.genes import get_measured_genes
from locuslake.functions.numbers import (
    GENOME_WIDE_Z,
    NOMINAL_Z,
    has_effect,
    z_score,
    zero_below,
)
from locuslake.operators.variants import aligned_effects, position_first
from locuslake.schema import (
    ASSAY,
    PARTITION_KEY,
    POSITION_KEY,
    PROTEIN,
    PROTEIN_LEVEL_DATASETS,
    STUDY_KEY,
    TRAIT,
    VARIANT_KEY,
)
from locuslake.workspace import broadcast_if_small, freeze, _hint_broadcast_if_small

HETEROGENEITY_FLOOR = 1e-4


def _effects_by_gene(
    rows: DataFrame, entries: DataFrame, distinct_columns: Sequence[str]
) -> DataFrame:
    """Return aligned effects with `gene`, for genes whose studies differ in `distinct_columns`."""
    gene_window = Window.partitionBy("gene")
    distinct_key = F.struct(*distinct_columns)
    studies = (
        get_measured_genes(entries)
        .withColumn(
            "has_partner",
            F.min(distinct_key).over(gene_window)
            != F.max(distinct_key).over(gene_window),
        )
        .filter("has_partner")
    )
    protein_level_rows = rows.filter(F.col("dataset").isin(*PROTEIN_LEVEL_DATASETS))
    return aligned_effects(
        protein_level_rows.join(broadcast_if_small(studies), list(STUDY_KEY)), ["gene"]
    )


def _inverse_variance_fit(
    points: DataFrame, group_columns: Sequence[str], x: Column
) -> DataFrame:
    """Regress `b` on `x` through the origin with weights 1 / se^2. Groups are assumed to be small.

    Returns `n`, `slope`, `slope_se` and Cochran's Q as `heterogeneity`. Q is summed from residuals
    because the one-pass formula suffers catastrophic cancellation for strong effects. The window
    and the aggregation share one shuffle.
    """
    weight, b = F.pow("se", -2), F.col("b")
    window = Window.partitionBy(*group_columns)
    slope = F.try_divide(
        F.sum(weight * x * b).over(window), F.sum(weight * x * x).over(window)
    )
    residual = b - F.col("slope") * x
    return (
        points.withColumn("slope", slope)
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("n"),
            F.max("slope").alias("slope"),
            F.pow(F.sum(weight * x * x), -0.5).alias("slope_se"),
            F.sum(weight * residual * residual).alias("heterogeneity"),
        )
        .withColumn(
            "heterogeneity", zero_below(F.col("heterogeneity"), HETEROGENEITY_FLOOR)
        )
    )


def compute_platform_replication(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Count how many of each protein study's hits replicate in each assay study of the same gene."""
    effects = _effects_by_gene(rows, entries, ["dataset"])
    join_key = position_first(*VARIANT_KEY, "gene")

    def select_z_scores(dataset: str) -> DataFrame:
        return effects.filter(F.col("dataset") == dataset).select(
            *join_key,
            F.col("study").alias(f"{dataset}_study"),
            z_score("b").alias(f"{dataset}_z"),
        )

    is_hit = F.abs("protein_z") >= GENOME_WIDE_Z
    is_concordant_hit = is_hit & (F.signum("protein_z") == F.signum("assay_z"))
    return (
        select_z_scores(PROTEIN)
        .join(select_z_scores(ASSAY), join_key)
        .groupBy("protein_study", "assay_study", "gene")
        .agg(
            F.count("*").alias("n_shared"),
            F.count_if(is_hit).alias("n_hits"),
            F.count_if(is_concordant_hit).alias("n_same_sign"),
            F.count_if(is_concordant_hit & (F.abs("assay_z") >= NOMINAL_Z)).alias(
                "n_replicated"
            ),
        )
    )


def meta_analyze_by_gene(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Run a fixed-effect meta-analysis of each variant shared by at least two studies of a gene."""
    effects = _effects_by_gene(rows, entries, STUDY_KEY)
    return (
        _inverse_variance_fit(effects, position_first(*VARIANT_KEY, "gene"), F.lit(1.0))
        .filter(F.col("n") >= 2)
        .select(
            "gene",
            *VARIANT_KEY,
            F.col("n").alias("n_studies"),
            F.col("slope").alias("pooled_beta"),
            F.col("slope_se").alias("pooled_se"),
            "heterogeneity",
        )
    )


def _filter_by_positions(rows: DataFrame, targets: DataFrame) -> DataFrame:
    positions = broadcast_if_small(targets.select(*POSITION_KEY).distinct())
    return rows.join(positions, list(POSITION_KEY), "semi")


def select_instruments(rows: DataFrame) -> DataFrame:
    """Select each protein study's strongest significant variant per chromosome, with effect `x`.

    Only positions with a significant row are aligned. All rows at those positions are included,
    because a more precise row for the same variant takes precedence even if it is less significant.
    """
    protein_level_rows = rows.filter(F.col("dataset").isin(*PROTEIN_LEVEL_DATASETS))
    significant_rows = protein_level_rows.filter(
        has_effect() & (F.abs(z_score()) >= GENOME_WIDE_Z)
    )
    abs_z = F.abs(z_score("b"))
    sort_key = F.struct(
        -abs_z, "pos", "low_allele", "high_allele", F.col("b").alias("x")
    )
    return (
        aligned_effects(_filter_by_positions(protein_level_rows, significant_rows))
        .filter(abs_z >= GENOME_WIDE_Z)
        .groupBy(*PARTITION_KEY)
        .agg(F.min(sort_key).alias("best"))
        .select(
            *PARTITION_KEY, "best.pos", "best.low_allele", "best.high_allele", "best.x"
        )
    )


def estimate_causal_effects(rows: DataFrame) -> DataFrame:
    """Run inverse-variance weighted Mendelian randomization of every protein on every trait."""
    instruments = freeze(select_instruments(rows))
    outcomes = aligned_effects(
        _filter_by_positions(rows.filter(F.col("dataset") == TRAIT), instruments)
    )
    points = outcomes.select(
        F.col("study").alias("trait_study"), *VARIANT_KEY, "b", "se"
    ).join(_hint_broadcast_if_small(instruments), list(VARIANT_KEY))
    return _inverse_variance_fit(
        points, [*STUDY_KEY, "trait_study"], F.col("x")
    ).withColumnsRenamed(
        {"n": "n_instruments", "slope": "estimate", "slope_se": "estimate_se"}
    )
