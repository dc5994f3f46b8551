"""Diff a new trait release against the stored one and upsert it into the lake."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.operators.harmonize import harmonize_trait_rows
from locuslake.operators.progress import STUDIES_PER_BATCH, study_batch_filters
from locuslake.operators.reconcile import join_null_safe
from locuslake.plans.commits import commit, recover_interrupted_commits
from locuslake.schema import (
    PARTITION_KEY,
    REPORTED_VARIANT_KEY,
    SPLIT,
    STANDARD_COLUMNS,
    TRAIT,
)
from locuslake.sources.lake import SPLIT_TYPES, Lake
from locuslake.sources.manifests import deduplicate_studies, trait_entries
from locuslake.workspace import broadcast_if_small, freeze, materialize, staged

MERGE_KEY = ("study", *REPORTED_VARIANT_KEY)
UPDATED = "updated"
INSERTED = "inserted"
KEPT = "kept"


def delivered_traits(manifest: DataFrame, trait_rows: DataFrame) -> DataFrame:
    """Harmonize the source rows of each study's first manifest entry, dropping null chromosomes."""
    studies = broadcast_if_small(
        deduplicate_studies(trait_entries(manifest)).select("src", "study")
    )
    rows = trait_rows.filter(F.col("chrom").isNotNull()).join(studies, "src")
    return harmonize_trait_rows(rows, ["study"])


def _compare_presence(
    delivered: DataFrame, stored: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    """Return the distinct combinations of `columns` with `is_delivered` and `is_stored` flags."""
    combined = delivered.select(*columns, F.lit(True).alias("is_new")).union(
        stored.select(*columns, F.lit(False))
    )
    return combined.groupBy(*columns).agg(
        F.bool_or("is_new").alias("is_delivered"),
        F.bool_or(~F.col("is_new")).alias("is_stored"),
    )


def diff_release(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Count added, removed, changed and unchanged variants per study and chromosome.

    A variant is unchanged if both sides have the same set of rows for it, ignoring duplicates.
    """
    is_delivered = F.col("is_delivered")
    is_stored = F.col("is_stored")
    rows = _compare_presence(
        delivered, stored.filter(F.col("chr").isNotNull()), ("study", *STANDARD_COLUMNS)
    )
    variants = rows.groupBy(*MERGE_KEY).agg(
        F.bool_or(is_delivered).alias("is_delivered"),
        F.bool_or(is_stored).alias("is_stored"),
        F.every(is_delivered & is_stored).alias("is_same"),
    )
    return variants.groupBy("study", "chr").agg(
        F.count_if(~is_stored).alias("n_added"),
        F.count_if(~is_delivered).alias("n_removed"),
        F.count_if(is_delivered & is_stored & ~F.col("is_same")).alias("n_changed"),
        F.count_if("is_same").alias("n_same"),
    )


def upsert_release(
    lake: Lake, delivered: DataFrame, studies_per_wave: int = STUDIES_PER_BATCH
) -> DataFrame:
    """Upsert the delivered variants, replacing their stored rows and preserving all others.

    Only partitions with delivered rows are read and rewritten. Returns a change log with the
    `outcome` (`updated` or `inserted`) of each delivered variant. The upsert is idempotent:
    rerunning it after an interruption at any point produces the same stored rows.
    """
    recover_interrupted_commits(lake, [TRAIT])
    updates = delivered.withColumns(
        {"dataset": F.lit(TRAIT), "file_name": F.col("study")}
    )
    with staged(updates) as staged_updates:
        affected_partitions = freeze(staged_updates.select(*PARTITION_KEY).distinct())
        files = freeze(
            lake.inventory([TRAIT], [SPLIT]).join(
                affected_partitions, list(PARTITION_KEY), "semi"
            )
        )
        n_studies = affected_partitions.select("study").distinct().count()
        change_logs = [
            _merge(
                lake,
                staged_updates.filter(batch_filter),
                lake.read_files(files.filter(batch_filter)),
            )
            for batch_filter in study_batch_filters(n_studies, studies_per_wave)
        ]
    return reduce(DataFrame.union, change_logs)


def _merge(lake: Lake, updates: DataFrame, stored: DataFrame) -> DataFrame:
    outcome = F.when(F.col("is_stored"), UPDATED).otherwise(INSERTED)
    changes = materialize(
        _compare_presence(updates, stored, MERGE_KEY)
        .filter("is_delivered")
        .select(*MERGE_KEY, outcome.alias("outcome"))
    )
    unchanged_rows = join_null_safe(stored, changes, MERGE_KEY, "anti").select(
        *SPLIT_TYPES
    )
    commit(lake, unchanged_rows.unionByName(updates), {TRAIT: SPLIT})
    return changes


def with_merge_outcomes(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the change log's `outcome` to the merged rows, defaulting to `kept`."""
    return join_null_safe(rows, changes, MERGE_KEY, "left").fillna({"outcome": KEPT})
