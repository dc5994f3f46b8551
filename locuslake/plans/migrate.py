"""Migrate a lake of flat files and chromosome folders to a single partitioned table."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.plans.commits import require_no_pending_commits
from locuslake.schema import FLAT, SPLIT, STUDY_KEY, TRAIT
from locuslake.sources.lake import SPLIT_TYPES, Lake, prefer_split, restore_empty_names
from locuslake.workspace import freeze


class MigrationResult(NamedTuple):
    """The migrated `rows`, and `left_out` counts of null-`chr` rows per study and layout."""

    rows: DataFrame
    left_out: DataFrame


def migrate_lake(source: Lake, target: Lake) -> MigrationResult:
    """Populate the target lake's split table without modifying the source lake.

    Each partition uses its split rows if present and falls back to its flat rows. `taken_from`
    records the layout used. For trait rows, a null `file_name` defaults to the study name.
    """
    if source.root == target.root or target.folders:
        raise ValueError("the new lake needs a root of its own, shared by all datasets")
    require_no_pending_commits(source)
    flat_rows = source.rows(FLAT)
    split_rows = source.rows(SPLIT)
    has_chr = F.col("chr").isNotNull()
    provenance = F.coalesce(
        "file_name", F.when(F.col("dataset") == TRAIT, F.col("study"))
    )
    rows = prefer_split(
        flat_rows.filter(has_chr), split_rows.filter(has_chr)
    ).withColumns({"file_name": provenance, "taken_from": F.col("layout")})
    table = replace(target.table(SPLIT), types={**SPLIT_TYPES, "taken_from": "string"})
    table.replace_partitions(rows)
    null_chr_counts = (
        flat_rows.unionByName(split_rows)
        .filter(~has_chr)
        .groupBy(*STUDY_KEY, "layout")
        .agg(F.count("*").alias("rows_null_chr"))
    )
    return MigrationResult(restore_empty_names(table.read()), freeze(null_chr_counts))
