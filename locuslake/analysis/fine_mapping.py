"""Fine-mapping of each protein's cis region, and colocalization with traits.

Both analyses weight variants by Wakefield's approximate Bayes factor. The factor overflows a
double for strong signals, so weights are kept in log space throughout.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locuslake.analysis.genes import get_measured_genes
from locuslake.functions.numbers import z_score, zero_below
from locuslake.operators.intervals import gene_windows, join_windows
from locuslake.operators.ranking import rank_within, running_sum
from locuslake.operators.variants import aligned_effects, position_first
from locuslake.schema import (
    PARTITION_KEY,
    PROTEIN_LEVEL_DATASETS,
    STUDY_KEY,
    TRAIT,
    VARIANT_KEY,
)
from locuslake.workspace import broadcast_if_small

CIS_MARGIN = 500_000
PRIOR_EFFECT_SD = 0.15
# Prior probabilities that a variant is causal in only one study, and in both.
PRIOR_SINGLE, PRIOR_SHARED = 1e-4, 1e-5
PROBABILITY_FLOOR = 1e-9

_LOG_SCALE_STEP = 512.0
# Squaring a z-score above this threshold risks overflowing a double.
_HUGE_Z = 1e150


def _log_weight() -> Column:
    """Return a variant's log Bayes factor, or an order-preserving surrogate if it would overflow.

    At that magnitude, any difference in z gives the weaker variant zero probability, so only the
    ordering matters.
    """
    total_sd = F.hypot("se", F.lit(PRIOR_EFFECT_SD))
    shrunk_z = F.abs(z_score("b")) * (PRIOR_EFFECT_SD / total_sd)
    log_shrunk_z = F.log(F.abs("b")) - F.log("se") + F.log(PRIOR_EFFECT_SD / total_sd)
    log_bayes_factor = F.log(F.col("se") / total_sd) + shrunk_z * shrunk_z / 2
    return F.when(shrunk_z < _HUGE_Z, log_bayes_factor).otherwise(
        _HUGE_Z**2 * log_shrunk_z
    )


def _sum_weights(
    df: DataFrame, group_columns: Sequence[str], log_columns: Sequence[str]
) -> DataFrame:
    """Return each group's row count `n` and weight sums, represented as `exp({name}_top) * {name}`.

    `product` is the sum of the weights' products, scaled by all the `_top` offsets. Offsets and
    sums stay separate because combining them would lose the sum to rounding. This takes one pass
    with map-side combining: terms are first summed in buckets of similar magnitude, and each
    group's few partial sums are then rescaled to its largest offset.
    """
    scales = {
        f"{x}_scale": F.rint(F.col(x) / _LOG_SCALE_STEP) * _LOG_SCALE_STEP
        for x in log_columns
    }
    max_scales = {
        f"{x}_top": F.max(f"{x}_scale").over(Window.partitionBy(*group_columns))
        for x in log_columns
    }
    factors = {x: [x] for x in log_columns} | {"product": log_columns}

    def sum_within_bucket(name: str) -> Column:
        return F.sum(
            F.exp(sum(F.col(x) - F.col(f"{x}_scale") for x in factors[name]))
        ).alias(name)

    def merge_partial_sums(name: str) -> Column:
        log_offset = sum(F.col(f"{x}_scale") - F.col(f"{x}_top") for x in factors[name])
        return F.sum(F.exp(log_offset + F.log(name))).alias(name)

    return (
        df.withColumns(scales)
        .groupBy(*group_columns, *scales)
        .agg(F.count("*").alias("n"), *map(sum_within_bucket, factors))
        .withColumns(max_scales)
        .groupBy(*group_columns, *max_scales)
        .agg(F.sum("n").alias("n"), *map(merge_partial_sums, factors))
    )


def _build_cis_windows(entries: DataFrame, genes: DataFrame) -> DataFrame:
    return broadcast_if_small(
        get_measured_genes(entries).join(gene_windows(genes, CIS_MARGIN), "gene")
    )


def _compute_cis_weights(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Compute `log_weight` for the variants in each protein study's cis window."""
    cis_rows = (
        rows.filter(F.col("dataset").isin(*PROTEIN_LEVEL_DATASETS))
        .join(windows, list(PARTITION_KEY))
        .filter(F.col("pos").between(F.col("window_start"), F.col("window_end")))
    )
    effects = aligned_effects(cis_rows, ["gene"])
    return effects.select(
        *STUDY_KEY, "gene", *VARIANT_KEY, _log_weight().alias("log_weight")
    )


def find_credible_sets(
    rows: DataFrame, entries: DataFrame, genes: DataFrame, coverage: float = 0.95
) -> DataFrame:
    """Find each protein study's smallest variant set whose posterior probability reaches `coverage`."""
    weights = _compute_cis_weights(rows, _build_cis_windows(entries, genes))
    ranked = rank_within(weights, STUDY_KEY, [F.desc("log_weight"), *VARIANT_KEY])
    totals = _sum_weights(
        ranked.withColumnRenamed("log_weight", "total"), STUDY_KEY, ["total"]
    )
    posteriors = ranked.join(broadcast_if_small(totals), list(STUDY_KEY)).withColumn(
        "probability", F.exp(F.col("log_weight") - F.col("total_top")) / F.col("total")
    )
    return (
        running_sum(posteriors, STUDY_KEY, F.col("probability"), "covered")
        .filter(F.col("covered") - F.col("probability") < coverage)
        .withColumn("set_rank", F.col("rank").cast("int"))
        .select(*STUDY_KEY, "set_rank", "gene", *VARIANT_KEY, "probability")
    )


def compute_colocalization(
    rows: DataFrame, entries: DataFrame, genes: DataFrame
) -> DataFrame:
    """Compute the posterior probability of a shared causal cis variant per protein study and trait.

    Applies the test of Giambartolomei et al. (2014) to the variants present in both studies.
    """
    windows = _build_cis_windows(entries, genes)
    cis_trait_rows = join_windows(
        rows.filter(F.col("dataset") == TRAIT),
        windows.select("chr", "window_start", "window_end"),
        how="semi",
    )
    trait_weights = aligned_effects(cis_trait_rows).select(
        F.col("study").alias("trait_study"), *VARIANT_KEY, _log_weight().alias("trait")
    )
    protein_weights = _compute_cis_weights(rows, windows).withColumnRenamed(
        "log_weight", "protein"
    )
    weight_sums = _sum_weights(
        protein_weights.join(trait_weights, position_first(*VARIANT_KEY)),
        [*STUDY_KEY, "trait_study", "gene"],
        ["protein", "trait"],
    )
    # Normalize each hypothesis by the product of the two studies' weight sums.
    shared_weight = F.col("product") / F.col("protein") / F.col("trait")
    protein_null_weight, trait_null_weight = (
        F.exp(-F.col(f"{x}_top")) / F.col(x) for x in ("protein", "trait")
    )
    # Competing hypotheses: no causal variant (H0), one study only (H1, H2), distinct variants (H3).
    competing_weight = (
        protein_null_weight * trait_null_weight
        + PRIOR_SINGLE * (protein_null_weight + trait_null_weight)
        + PRIOR_SINGLE**2 * (1 - shared_weight)
    )
    posterior = zero_below(
        PRIOR_SHARED
        * shared_weight
        / (PRIOR_SHARED * shared_weight + competing_weight),
        PROBABILITY_FLOOR,
    )
    return weight_sums.select(
        *STUDY_KEY,
        "trait_study",
        "gene",
        F.col("n").alias("n_variants"),
        posterior.alias("shared_probability"),
    )
