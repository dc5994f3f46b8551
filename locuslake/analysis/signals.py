"""Identify significant associations and group them into genomic loci."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locuslake.functions.numbers import (
    floor_to,
    has_effect,
    is_proportion,
    is_significant,
    z_score,
)
from locuslake.operators.clumping import clump
from locuslake.operators.ranking import SLICE_ROWS, rank_within, running_min
from locuslake.operators.variants import (
    get_significant_sites,
    nulls_last,
    position_first,
    filter_site_rows,
    aggregate_sites,
    strongest_position,
    filter_variant_rows,
)
from locuslake.schema import (
    POSITION_KEY,
    PROTEIN_LEVEL_DATASETS,
    REPORTED_VARIANT_KEY,
    STANDARD_COLUMNS,
    STUDY_KEY,
    TRAIT,
)
from locuslake.workspace import broadcast_if_small, materialize

_CUTOFF_BUCKETS_PER_HIT = 8


def filter_significant(df: DataFrame) -> DataFrame:
    """Return deduplicated genome-wide significant associations with a `z` column.

    The filter uses `mlogp` because the smallest p-values underflow.
    """
    significant_df = (
        df.filter(is_significant()).select(*STUDY_KEY, *STANDARD_COLUMNS).distinct()
    )
    return significant_df.withColumn("z", F.when(has_effect(), z_score()))


def get_top_sites(df: DataFrame, count: int = 10) -> DataFrame:
    """Return each study's top `count` sites by `mlogp`, regardless of significance.

    Each site is labeled with the smallest identifier among its top-scoring rows.

    Sites are hashed into buckets. The top `count` bucket maxima come from distinct sites, so they
    give a lower bound for the result. Only the few rows at or above that cutoff are shuffled.
    """
    candidates_df = filter_site_rows(df)
    study_window = Window.partitionBy(*STUDY_KEY)
    bucket = F.pmod(F.xxhash64(*POSITION_KEY), F.lit(count * _CUTOFF_BUCKETS_PER_HIT))
    cutoffs_df = (
        candidates_df.groupBy(*STUDY_KEY, bucket)
        .agg(F.max("mlogp").alias("cutoff"))
        .withColumn(
            "place", F.row_number().over(study_window.orderBy(F.desc("cutoff")))
        )
        .filter(F.col("place") == count)
        .select(*STUDY_KEY, "cutoff")
    )
    return (
        candidates_df.join(broadcast_if_small(cutoffs_df), list(STUDY_KEY), "left")
        .filter(F.col("cutoff").isNull() | (F.col("mlogp") >= F.col("cutoff")))
        .groupBy(position_first(*POSITION_KEY, *STUDY_KEY))
        .agg(
            F.max("mlogp").alias("mlogp"),
            F.min(F.struct(-F.col("mlogp"), *nulls_last("snp")))["snp"].alias("snp"),
        )
        .withColumn(
            "hit_rank",
            F.row_number().over(study_window.orderBy(F.desc("mlogp"), *POSITION_KEY)),
        )
        .filter(F.col("hit_rank") <= count)
        .select(*STUDY_KEY, "hit_rank", *POSITION_KEY, "snp", "mlogp")
    )


def compute_q_values(df: DataFrame) -> DataFrame:
    """Compute the Benjamini-Hochberg `q_value` of every test within each study.

    In descending p-value order, q is the running minimum of p * m / r. The first of any tied
    p-values has the highest r, so ties get the same q even when they are split across tasks.
    """
    pvalues_df = (
        filter_variant_rows(df.filter(is_proportion("pval")))
        .groupBy(*STUDY_KEY, *REPORTED_VARIANT_KEY)
        .agg(F.min("pval").alias("pval"))
    )
    ranked_df = rank_within(
        pvalues_df, STUDY_KEY, [F.desc("pval"), *REPORTED_VARIANT_KEY], SLICE_ROWS
    )
    n_tests = F.col("group_size")
    adjusted_pval = F.col("pval") * n_tests / (n_tests - F.col("rank") + 1)
    return running_min(ranked_df, STUDY_KEY, adjusted_pval, "q_value").select(
        *pvalues_df.columns, "q_value"
    )


def find_lead_sites(df: DataFrame, radius: int = 250_000) -> DataFrame:
    """Find each study's lead sites by distance-based clumping of its significant sites."""
    return clump(get_significant_sites(df), radius)


def find_shared_loci(df: DataFrame, max_gap: int = 500_000) -> DataFrame:
    """Merge significant positions across studies into loci with gaps of at most `max_gap`.

    Positions in a bin of that width always belong to the same locus, so only the bin endpoints
    need sorting: a few hundred rows per chromosome, regardless of the number of hits.
    """
    binned_df = materialize(get_significant_sites(df)).withColumn(
        "bin", floor_to(F.col("pos"), max_gap)
    )
    chromosome_window = Window.partitionBy("chr").orderBy("bin")
    is_same_locus = (
        F.col("first_pos") - F.lag("last_pos").over(chromosome_window) <= max_gap
    )
    bins_df = broadcast_if_small(
        binned_df.groupBy("chr", "bin")
        .agg(F.min("pos").alias("first_pos"), F.max("pos").alias("last_pos"))
        .withColumn(
            "opens_at", F.when(is_same_locus, None).otherwise(F.col("first_pos"))
        )
        .select(
            "chr", "bin", F.max("opens_at").over(chromosome_window).alias("start_pos")
        )
    )
    locus_key = ["chr", "start_pos"]
    locus_sites_df = binned_df.join(bins_df, ["chr", "bin"])
    locus_stats_df = (
        locus_sites_df.groupBy(*locus_key, "pos")
        .agg(F.max("mlogp").alias("mlogp"))
        .groupBy(*locus_key)
        .agg(
            F.max("pos").alias("end_pos"),
            F.count("*").alias("n_positions"),
            strongest_position().alias("lead_pos"),
            F.max("mlogp").alias("lead_mlogp"),
        )
    )
    study_counts_df = (
        locus_sites_df.select(*locus_key, *STUDY_KEY)
        .distinct()
        .groupBy(*locus_key)
        .agg(
            F.count("*").alias("n_studies"),
            F.count_distinct("dataset").alias("n_datasets"),
        )
    )
    return locus_stats_df.join(study_counts_df, locus_key).select(
        *locus_key,
        "end_pos",
        "n_positions",
        "n_studies",
        "n_datasets",
        "lead_pos",
        "lead_mlogp",
    )


def rank_protein_hits_in_traits(df: DataFrame) -> DataFrame:
    """Rank trait studies by `mlogp` at each position that is significant in a protein study."""
    protein_hits_df = (
        get_significant_sites(df.filter(F.col("dataset").isin(*PROTEIN_LEVEL_DATASETS)))
        .groupBy(*POSITION_KEY)
        .agg(F.count("*").alias("n_protein_studies"))
    )
    matched_df = df.filter(F.col("dataset") == TRAIT).join(
        broadcast_if_small(protein_hits_df), list(POSITION_KEY)
    )
    rank_window = Window.partitionBy(*position_first(*POSITION_KEY)).orderBy(
        F.desc("mlogp"), "study"
    )
    return aggregate_sites(matched_df, ["n_protein_studies"]).select(
        *POSITION_KEY,
        F.col("study").alias("trait_study"),
        "n_protein_studies",
        F.col("mlogp").alias("trait_mlogp"),
        F.row_number().over(rank_window).alias("trait_rank"),
    )
