"""Partition flat studies by chromosome and verify that their flat files are redundant.

Neither job deletes anything. A study is reported as `retirable` when a full read of its partitions
exactly matches its flat rows. The owner can then safely delete the files in `flat_paths`.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locuslake.operators.progress import STUDIES_PER_BATCH, split_into_study_batches
from locuslake.operators.reconcile import (
    compute_fingerprints,
    join_null_safe,
    merged_fingerprint,
    count_unmatched_rows,
)
from locuslake.plans import commits
from locuslake.plans.repair import inspect_files
from locuslake.schema import DATASETS, FLAT, PARTITION_KEY, SPLIT, STUDY_KEY, TRAIT
from locuslake.sources.lake import Lake
from locuslake.workspace import freeze, _hint_broadcast_if_small


def split_flat_studies(
    lake: Lake,
    datasets: Sequence[str] = DATASETS,
    studies_per_wave: int = STUDIES_PER_BATCH,
) -> DataFrame:
    """Write each flat study's rows to its chromosome partitions and return a per-study report.

    Trait rows use the study name as `file_name` and overwrite existing partitions. Other datasets
    resume an earlier split: existing partitions are kept and the remaining rows are copied as is.
    Rows with a null chromosome are not copied. A corrupt study is skipped and reported with an
    `error`. A corrupt partition that would be kept is also an `error`.

    Completed splits are not repeated: later runs reread a flat file only if it was rewritten.
    Otherwise they report `was_moved`; use `reconcile_flat_studies` to check if it is redundant.
    """
    # Also finish any interrupted split. The partitions it was writing are never reused.
    if pending_records := commits.list_unresolved_records(
        lake, commits.MOVING, datasets
    ):
        pending_partitions = lake.spark.read.parquet(*pending_records).withColumn(
            "layout", F.lit(SPLIT)
        )
        pending_datasets = (
            row.dataset
            for row in pending_partitions.select("dataset").distinct().collect()
        )
        datasets = sorted({*datasets, *pending_datasets})
    commits.recover_interrupted_commits(lake, datasets)
    files = lake.with_moves(lake.inventory(datasets))
    files = freeze(
        files.join(pending_partitions, pending_partitions.columns, "anti")
        if pending_records
        else files
    )
    unmoved_files = files.filter("NOT was_moved")
    report = _run_in_batches(
        unmoved_files, studies_per_wave, lambda batch: _split(lake, batch, datasets)
    )
    for record_path in pending_records:
        commits.mark_resolved(lake, record_path)
    already_moved = _flat_studies(files.filter("was_moved")).withColumn(
        "was_moved", F.lit(True)
    )
    return (
        report.unionByName(already_moved, allowMissingColumns=True)
        .fillna(0)
        .fillna(False)
    )


def reconcile_flat_studies(
    lake: Lake,
    datasets: Sequence[str] | None = None,
    studies_per_wave: int = STUDIES_PER_BATCH,
) -> DataFrame:
    """Reconcile each flat study against its current partitions without writing anything.

    `missing_rows` counts flat rows not found in any partition. `extra_rows` counts rows found only
    in the partitions of the flat study's chromosomes. Corruption on either side is an `error`.
    """
    files = freeze(lake.inventory(datasets))
    return _run_in_batches(
        files, studies_per_wave, lambda batch: _reconcile(lake, batch)
    )


def get_deletable_files(report: DataFrame) -> DataFrame:
    """Return the `path` of each flat file that a split or reconcile report marks safe to delete."""
    return report.filter("retirable").select(
        *STUDY_KEY, F.explode("flat_paths").alias("path")
    )


def _run_in_batches(
    files: DataFrame,
    studies_per_wave: int,
    process_batch: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    n_studies = _flat_studies(files).count()
    return reduce(
        DataFrame.unionByName,
        map(
            process_batch, split_into_study_batches(files, n_studies, studies_per_wave)
        ),
    )


def _filter_by_layout(files: DataFrame, layout: str) -> DataFrame:
    return files.filter(F.col("layout") == layout)


def _flat_studies(files: DataFrame) -> DataFrame:
    paths = F.sort_array(F.collect_list("path")).alias("flat_paths")
    return _filter_by_layout(files, FLAT).groupBy(*STUDY_KEY).agg(paths)


def _targets(flat_files: DataFrame, split_files: DataFrame) -> DataFrame:
    """Return one row per flat study and chromosome, with the state of its target partition.

    `fingerprint` and `n_rows` describe the flat rows. If the partition exists, `is_intact` is set
    and `found` holds its fingerprint. All four are null for a study with a `flat_error`.
    """
    file_stats = inspect_files(
        flat_files.unionByName(split_files.join(flat_files, list(STUDY_KEY), "semi"))
    )
    is_flat = F.col("layout") == FLAT
    study_window = Window.partitionBy(*STUDY_KEY)
    flat_corruption = F.min(F.when(is_flat, F.col("damage"))).over(study_window)
    flat_paths = F.collect_set(F.when(is_flat, F.col("path"))).over(study_window)
    fingerprint = merged_fingerprint(is_flat & F.col("flat_error").isNull())
    is_intact = F.every(F.when(~is_flat, F.col("damage").isNull()))
    return (
        file_stats.withColumn(
            "flat_error", F.concat(F.lit("a flat file "), flat_corruption)
        )
        .withColumn("flat_paths", F.sort_array(flat_paths))
        .groupBy(*PARTITION_KEY, "flat_error", "flat_paths")
        .agg(
            fingerprint.alias("fingerprint"),
            fingerprint["n_rows"].alias("n_rows"),
            F.when(fingerprint.isNotNull(), merged_fingerprint(~is_flat)).alias(
                "found"
            ),
            F.when(fingerprint.isNotNull(), is_intact).alias("is_intact"),
        )
    )


def _group_datasets_by_table(lake: Lake, datasets: Sequence[str]) -> list[list[str]]:
    """Group the datasets by their target split table."""
    groups = {}
    for dataset in datasets:
        groups.setdefault(lake.table(SPLIT, dataset).path, []).append(dataset)
    return list(groups.values())


def _split(lake: Lake, files: DataFrame, datasets: Sequence[str]) -> DataFrame:
    flat_files = _filter_by_layout(files, FLAT)
    has_chr = F.col("chr").isNotNull()
    retained_files = _filter_by_layout(files, SPLIT).filter(
        (F.col("dataset") != TRAIT) & has_chr
    )
    is_target = has_chr & F.col("n_rows").isNotNull()
    is_written = is_target & F.col("is_intact").isNull()
    targets = freeze(_targets(flat_files, retained_files))

    planned_partitions = targets.filter(is_written).select(*PARTITION_KEY)
    with commits.write_ahead_record(lake, commits.MOVING, datasets, planned_partitions):
        partition_keys = _hint_broadcast_if_small(planned_partitions)
        source_files = flat_files.join(partition_keys, list(STUDY_KEY), "semi")
        provenance = F.when(F.col("dataset") == TRAIT, F.col("study")).otherwise(
            F.col("file_name")
        )
        # `dataset` is added after the scan, so filters on it can't be pushed down. Prune the file list.
        for dataset_group in _group_datasets_by_table(lake, datasets):
            rows = lake.read_files(
                source_files.filter(F.col("dataset").isin(dataset_group))
            )
            rows = rows.join(partition_keys, list(PARTITION_KEY), "semi").withColumn(
                "file_name", provenance
            )
            lake.write(SPLIT, rows, dataset_group)

    written_fingerprints = compute_fingerprints(lake.partition_rows(planned_partitions))
    written_fingerprints = written_fingerprints.select(
        *PARTITION_KEY, F.col("fingerprint").alias("read_back")
    )
    fingerprints_match = F.col("fingerprint").eqNullSafe(
        F.coalesce("found", "read_back")
    )
    error = _corrupt_target_error().when(
        is_written & ~fingerprints_match, "a partition was not written in full"
    )
    counts = {
        "partitions_written": F.count_if(is_written),
        "partitions_kept": F.count("is_intact"),
        "partitions_differing": F.count_if(
            is_target & (~fingerprints_match | error.isNotNull())
        ),
        "rows_written": F.sum(F.when(is_written, F.col("n_rows"))),
        "rows_null_chr": F.sum(F.when(~has_chr, F.col("n_rows"))),
    }
    comparison = targets.join(written_fingerprints, list(PARTITION_KEY), "left")
    report = _build_report(
        comparison, counts, ["partitions_differing", "rows_null_chr"], error
    )
    lake.mark_moved(
        flat_files.join(report.filter("error IS NULL"), list(STUDY_KEY), "semi")
    )
    return report


def _reconcile(lake: Lake, files: DataFrame) -> DataFrame:
    flat_files = _filter_by_layout(files, FLAT)
    split_files = _filter_by_layout(files, SPLIT)
    targets = freeze(_targets(flat_files, split_files))

    # Only existing partitions with a fingerprint mismatch need a row-level comparison.
    mismatched_partitions = _hint_broadcast_if_small(
        targets.filter("found != fingerprint").select(*PARTITION_KEY)
    )
    flat_rows = lake.read_files(
        flat_files.join(mismatched_partitions, list(STUDY_KEY), "semi")
    )
    split_files = join_null_safe(
        split_files, mismatched_partitions, PARTITION_KEY, "semi"
    )
    unmatched_counts = count_unmatched_rows(
        join_null_safe(flat_rows, mismatched_partitions, PARTITION_KEY, "semi"),
        lake.read_files(split_files, skip_damage=True),
    )
    n_missing = F.when(F.col("found").isNull(), F.col("n_rows")).otherwise(
        F.col("only_left")
    )
    counts = {
        "flat_rows": F.sum("n_rows"),
        "missing_rows": F.sum(n_missing),
        "extra_rows": F.sum(F.when(F.col("chr").isNotNull(), F.col("only_right"))),
    }
    comparison = join_null_safe(targets, unmatched_counts, PARTITION_KEY, "left")
    return _build_report(
        comparison, counts, ["missing_rows", "extra_rows"], _corrupt_target_error()
    )


def _corrupt_target_error() -> Column:
    return F.when(~F.col("is_intact"), "a partition is damaged")


def _build_report(
    targets: DataFrame,
    counts: Mapping[str, Column],
    must_be_zero: Sequence[str],
    error: Column,
) -> DataFrame:
    retirable = F.col("error").isNull() & (F.greatest(*must_be_zero) == 0)
    return freeze(
        targets.groupBy(*STUDY_KEY, "flat_paths")
        .agg(
            *(
                F.coalesce(count, F.lit(0)).alias(name)
                for name, count in counts.items()
            ),
            F.min(F.coalesce("flat_error", error)).alias("error"),
        )
        .select(
            *STUDY_KEY, *counts, retirable.alias("retirable"), "flat_paths", "error"
        )
    )
