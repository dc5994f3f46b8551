"""Per-study quality control of the stored associations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locuslake.functions.identifiers import starts_with_rs
from locuslake.functions.normal import two_sided_mlogp
from locuslake.functions.numbers import (
    finite,
    has_effect,
    has_standard_error,
    is_finite,
    is_proportion,
    z_score,
)
from locuslake.operators.median import exact_median
from locuslake.operators.variants import orient_alleles, position_first
from locuslake.schema import (
    PARTITION_KEY,
    POSITION_KEY,
    REPORTED_VARIANT_KEY,
    STUDY_KEY,
    VARIANT_KEY,
)

# The median of the chi-squared distribution with one degree of freedom.
NULL_MEDIAN_CHI_SQUARED = 0.4549364231
COMMON_FREQUENCY_RANGE = (0.05, 0.95)


def summarize_partition_contents(df: DataFrame) -> DataFrame:
    """Summarize counts and position range per partition and source file to validate a load."""
    return df.groupBy(*PARTITION_KEY, "file_name").agg(
        F.count("*").alias("n_rows"),
        F.count("eaf").alias("n_with_eaf"),
        F.count_distinct("snp").alias("n_snps"),
        F.min("pos").alias("min_pos"),
        F.max("pos").alias("max_pos"),
    )


def summarize_partition_signals(df: DataFrame) -> DataFrame:
    """Return the row count, distinct SNP count and maximum finite `mlogp` per partition."""
    return df.groupBy(*STUDY_KEY, "chr").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("snp").alias("n_snps"),
        F.max(finite("mlogp")).alias("max_mlogp"),
    )


def profile_partitions(df: DataFrame) -> DataFrame:
    """Profile each partition's size, position range, maximum `mlogp` and share of dataset rows."""
    dataset_row_count = F.sum("n_rows").over(Window.partitionBy("dataset"))
    return (
        df.groupBy(*STUDY_KEY, "layout", "chr")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("pos").alias("n_positions"),
            F.min("pos").alias("min_pos"),
            F.max("pos").alias("max_pos"),
            F.max(finite("mlogp")).alias("max_mlogp"),
        )
        .withColumn("row_share", F.col("n_rows") / dataset_row_count)
    )


def profile_studies(df: DataFrame) -> DataFrame:
    """Profile duplicates, nulls, rare variants, indels and effect sizes per study and layout."""
    is_rare = is_proportion("eaf") & ~F.col("eaf").between(0.01, 0.99)
    return df.groupBy(*STUDY_KEY, "layout").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(F.struct(*REPORTED_VARIANT_KEY)).alias("n_variants"),
        (F.count("*") - F.count_if(starts_with_rs(F.col("snp")))).alias("n_not_rs"),
        F.count_if(F.col("eaf").isNull()).alias("n_no_eaf"),
        F.count_if(is_rare).alias("n_rare"),
        F.count_if(F.length("effect_allele") != F.length("other_allele")).alias(
            "n_indels"
        ),
        F.count_if(F.col("pval") == 0.0).alias("n_zero_pval"),
        F.avg(F.abs(finite("beta"))).alias("mean_abs_beta"),
        F.stddev_samp(finite("beta")).alias("sd_beta"),
    )


def check_pvalue_consistency(df: DataFrame) -> DataFrame:
    """Count the rows per study whose `mlogp` is inconsistent with `pval`, or with `beta` and `se`.

    A high count on either check suggests an incorrect column mapping.
    """
    has_pval = (F.col("pval") > 0.0) & (F.col("pval") <= 1.0)
    recomputed_df = df.select(
        *STUDY_KEY,
        "mlogp",
        F.when(is_finite("mlogp") & has_pval, -F.log10("pval")).alias("from_pval"),
        F.when(is_finite("mlogp") & has_effect(), z_score()).alias("z"),
    ).withColumn("from_z", two_sided_mlogp(F.col("z")))
    mlogp = F.col("mlogp")
    from_pval = F.col("from_pval")
    from_z = F.col("from_z")
    return recomputed_df.groupBy(*STUDY_KEY).agg(
        F.count(from_pval).alias("n_pval_checked"),
        F.count_if(F.abs(mlogp - from_pval) > 0.01).alias("n_pval_off"),
        F.count(from_z).alias("n_z_checked"),
        F.count_if(~mlogp.between(0.99 * from_z - 0.05, 1.01 * from_z + 0.05)).alias(
            "n_z_off"
        ),
    )


def compute_frequency_concordance(df: DataFrame, min_studies: int = 3) -> DataFrame:
    """Compare each study's allele frequencies with the median across all studies.

    A study that reports the other allele's frequency has a correlation near -1. Variants are
    deduplicated first, so the median's window has one row per study.
    """
    variant_window = Window.partitionBy(*position_first(*VARIANT_KEY)).orderBy(
        "frequency"
    )
    full_window = variant_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    frequency = F.col("frequency")
    consensus = F.col("consensus")
    is_median_row = F.abs(2 * F.col("place") - F.col("n_studies") - 1) <= 1
    consensus_df = (
        orient_alleles(df.filter(is_proportion("eaf")))
        .groupBy(*STUDY_KEY, *VARIANT_KEY)
        .agg(F.min("frequency").alias("frequency"))
        .withColumns(
            {
                "place": F.row_number().over(variant_window),
                "n_studies": F.count("*").over(full_window),
            }
        )
        .filter(F.col("n_studies") >= min_studies)
        .withColumn(
            "consensus", F.avg(F.when(is_median_row, frequency)).over(full_window)
        )
    )
    has_variance = (F.min(frequency) < F.max(frequency)) & (
        F.min(consensus) < F.max(consensus)
    )
    correlation = F.try_divide(
        F.covar_pop(frequency, consensus),
        F.stddev_pop(frequency) * F.stddev_pop(consensus),
    )
    return consensus_df.groupBy(*STUDY_KEY).agg(
        F.count("*").alias("n_compared"),
        F.avg(F.abs(frequency - consensus)).alias("mean_gap"),
        F.max(F.abs(frequency - consensus)).alias("max_gap"),
        F.when(has_variance, correlation).alias("correlation"),
    )


def compute_inflation_factors(df: DataFrame) -> DataFrame:
    """Compute each study's genomic inflation factor, overall and per allele-frequency band."""
    band = (
        F.when(F.col("eaf").between(*COMMON_FREQUENCY_RANGE), "common")
        .when(is_proportion("eaf"), "rare")
        .otherwise("unknown")
    )
    z_scores_df = df.filter(has_effect()).select(
        *STUDY_KEY,
        z_score().alias("z"),
        F.explode(F.array(band, F.lit("all"))).alias("band"),
    )
    return exact_median(
        z_scores_df, [*STUDY_KEY, "band"], F.col("z") * F.col("z")
    ).select(
        *STUDY_KEY,
        "band",
        F.col("n_values").alias("n_tests"),
        (F.col("median") / NULL_MEDIAN_CHI_SQUARED).alias("inflation"),
    )


def estimate_sample_sizes(df: DataFrame) -> DataFrame:
    """Estimate effective sample size per study as the median of 1 / (2 * eaf * (1 - eaf) * se^2).

    The standard schema has no sample size, but many downstream methods require one. The formula
    assumes effects are in standard deviations. Rare variants are excluded as too noisy.
    """
    eaf, se = F.col("eaf"), F.col("se")
    common_df = df.filter(has_standard_error() & eaf.between(*COMMON_FREQUENCY_RANGE))
    sample_sizes_df = exact_median(
        common_df, STUDY_KEY, F.pow(se, -2) / (2 * eaf * (1 - eaf))
    )
    return sample_sizes_df.withColumnsRenamed(
        {"n_values": "n_tests", "median": "sample_size"}
    )


def profile_strand_ambiguity(df: DataFrame) -> DataFrame:
    """Count the palindromic and opposite-strand single-nucleotide variants in each study.

    A palindromic variant (A/T or C/G) is the same on both strands, so allele alignment can't verify
    its effect sign. A variant is `opposite` if more studies report the complementary alleles at its
    position; it then silently fails to match them in every cross-study analysis.
    """
    alleles = F.concat("low_allele", "high_allele")
    reverse_complement = F.reverse(F.translate(alleles, "ACGT", "TGCA"))
    # An allele pair and its complement share a key; `strand` is 1 or -1, or 0 if palindromic.
    strand = (
        F.when(alleles < reverse_complement, 1)
        .when(alleles > reverse_complement, -1)
        .otherwise(0)
    )
    strand_balance = F.sum("side").over(
        Window.partitionBy(*position_first(*POSITION_KEY, "pair"))
    )
    return (
        orient_alleles(df)
        .filter(F.col("low_allele").isin(*"ACGT") & F.col("high_allele").isin(*"ACGT"))
        .select(
            *STUDY_KEY,
            *POSITION_KEY,
            F.least(alleles, reverse_complement).alias("pair"),
            strand.alias("side"),
        )
        .distinct()
        .withColumn("is_opposite", F.col("side") * strand_balance < 0)
        .groupBy(*STUDY_KEY)
        .agg(
            F.count("*").alias("n_variants"),
            F.count_if(F.col("side") == 0).alias("n_palindromic"),
            F.count_if("is_opposite").alias("n_opposite"),
        )
    )
