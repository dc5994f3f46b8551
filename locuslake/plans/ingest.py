"""Ingest the studies listed in a manifest into the lake.

One job handles all three publishers, separately or together. They differ in how a study is stored:

    trait    flat, partitioned later by `plans.repartition`
    protein  split, overwriting the partitions present in the source
    assay    split, adding only missing partitions

Completed studies are skipped without reading their sources. The rest are downloaded and parsed
once into a staging table, then validated in full before any rows are written, so an invalid study
writes nothing and does not block the others. Valid studies are joined to their lookup table once
and staged by `plans.commits`. That staged copy is used for both the row counts and the final write.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.functions.chromosomes import is_bad_chromosome
from locuslake.operators.harmonize import Lookups, harmonize
from locuslake.operators.progress import (
    SKIP_COMPLETE,
    SKIP_FLAT,
    STUDIES_PER_BATCH,
    decide_loads,
    split_into_study_batches,
)
from locuslake.plans.commits import committing, recover_interrupted_commits
from locuslake.schema import (
    ASSAY,
    CHROMOSOMES,
    DATASETS,
    FLAT,
    PARTITION_KEY,
    PROTEIN,
    SPLIT,
    STUDY_KEY,
    TRAIT,
)
from locuslake.sources import delimited
from locuslake.sources.formats import FORMATS, PROTEIN_FILE
from locuslake.sources.lake import Lake
from locuslake.sources.manifests import deduplicate_studies
from locuslake.sources.origin import MAX_DOWNLOADS, Origin
from locuslake.sources.unpack import source_size, unpack_sources
from locuslake.workspace import (
    ScratchDirectory,
    broadcast_if_small,
    freeze,
    _hint_broadcast_if_small,
)

WRITTEN, FAILED = "written", "failed"

_COUNT_COLUMNS = ("rows_written", "rows_null_chr")
_SOURCES_PER_CORE = 4


@dataclass(frozen=True)
class LoadOptions:
    """Completeness criteria, batch size and concurrency limit for a load.

    A study is complete when all `expected_chromosomes` are stored; `skip_split_traits` extends that
    rule to trait studies. `max_downloads` limits the number of concurrent downloads.
    """

    expected_chromosomes: tuple[int, ...] = CHROMOSOMES
    skip_split_traits: bool = False
    studies_per_wave: int = STUDIES_PER_BATCH
    max_downloads: int = MAX_DOWNLOADS


def load_studies(
    lake: Lake,
    manifest_df: DataFrame,
    resolver: Origin = Origin(),
    read_lookups: Callable[[Sequence[str]], Lookups] = lambda datasets: Lookups(),
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Load the pending studies in `manifest_df` and return a report row per entry.

    `read_lookups` is called at most once, with the datasets that have pending studies. The report
    has `dataset`, `entry`, `study`, `status`, `rows_written`, `rows_null_chr` (rows dropped for a
    null chromosome) and, for failed studies, the `error`.
    """
    datasets = sorted(
        row.dataset for row in manifest_df.select("dataset").distinct().collect()
    )
    recover_interrupted_commits(lake, datasets)
    stored_df = broadcast_if_small(
        lake.inventory(datasets).select(*PARTITION_KEY, "layout")
    )
    plan_df = freeze(_plan_load(manifest_df, stored_df, options))
    pending_df = plan_df.filter(F.col("status").isNull())
    skipped_df = plan_df.filter(F.col("status").isNotNull())
    outcomes = [
        skipped_df.withColumns(dict.fromkeys([*_COUNT_COLUMNS, "error"], F.lit(None)))
    ]
    if pending_counts := dict(pending_df.groupBy("dataset").count().collect()):
        datasets, n_pending = sorted(pending_counts), sum(pending_counts.values())
        lookups = read_lookups(datasets)
        layouts = {dataset: FLAT if dataset == TRAIT else SPLIT for dataset in datasets}
        batch_size = min(n_pending, options.studies_per_wave)
        for batch_df in split_into_study_batches(
            pending_df, n_pending, options.studies_per_wave
        ):
            blocks_df = _read_source_blocks(
                batch_df, batch_size, resolver, options.max_downloads
            )
            with ScratchDirectory(lake.spark) as scratch:
                lines_df = scratch.table(_parse_blocks(blocks_df, datasets))
                files_df = freeze(_assign_entry_status(batch_df, lines_df))
                new_rows_df = _build_new_rows(
                    lines_df, files_df, datasets, lookups, stored_df
                )
                with committing(lake, new_rows_df, layouts) as staged_df:
                    outcomes.append(
                        files_df.join(
                            freeze(_count_rows_per_file(staged_df)), "file_id", "left"
                        )
                    )
    return reduce(DataFrame.unionByName, map(_build_report, outcomes))


def check_sources(
    manifest_df: DataFrame,
    resolver: Origin = Origin(),
    max_downloads: int = MAX_DOWNLOADS,
) -> DataFrame:
    """Download and parse the source of every named study as a dry run, without loading it.

    Returns each study's `n_rows`, or the `error` that a real load would report.
    """
    studies_df = freeze(
        deduplicate_studies(manifest_df).withColumn(
            "file_id", F.monotonically_increasing_id()
        )
    )
    blocks_df = _read_source_blocks(
        studies_df, studies_df.count(), resolver, max_downloads
    )
    files_df = _assign_entry_status(studies_df, _parse_blocks(blocks_df, DATASETS))
    return freeze(files_df.select(*STUDY_KEY, "src", "n_rows", "error"))


def _plan_load(
    manifest_df: DataFrame, stored_df: DataFrame, options: LoadOptions
) -> DataFrame:
    """Add a `file_id` and a `status` to each entry: its skip reason, or null if it is pending."""
    decisions_df = decide_loads(
        manifest_df, stored_df, options.expected_chromosomes, options.skip_split_traits
    )
    status = (
        F.when(F.col("study").isNull(), "skipped_no_name")
        .when(~F.col("is_first"), "skipped_repeat")
        .when(F.col("decision") == SKIP_FLAT, "skipped_flat")
        .when(F.col("decision") == SKIP_COMPLETE, "skipped_complete")
    )
    return decisions_df.withColumns(
        {"status": status, "file_id": F.monotonically_increasing_id()}
    )


def _read_source_blocks(
    pending_df: DataFrame, n_sources: int, resolver: Origin, max_downloads: int
) -> DataFrame:
    """Read the sources as text blocks, repartitioning only where cores would otherwise be idle."""
    files_df = pending_df.withColumnRenamed("dataset", "file_kind")
    n_cores = pending_df.sparkSession.sparkContext.defaultParallelism
    # Use one task per source, plus extra tasks to read the stripes of a few large archives.
    n_readers = min(max(n_sources, n_cores), max_downloads)
    if n_readers < n_cores or n_sources < _SOURCES_PER_CORE * n_cores:
        return delimited.repartition_blocks(
            unpack_sources(files_df, resolver, n_readers)
        )
    files_df = freeze(files_df.withColumn("size", source_size(resolver, F.col("src"))))
    total_bytes = files_df.agg(F.sum("size")).first()[0] or 0
    is_oversized = F.col("size") * n_cores > total_bytes
    oversized_df = delimited.repartition_blocks(
        unpack_sources(files_df.filter(is_oversized), resolver, n_cores)
    )
    return oversized_df.union(
        unpack_sources(files_df.filter(~is_oversized), resolver, n_readers)
    )


def _parse_blocks(blocks_df: DataFrame, datasets: Sequence[str]) -> DataFrame:
    formats = [FORMATS[dataset] for dataset in datasets]
    lines_df = delimited.parse_lines(
        blocks_df, formats, allow_non_finite=True, is_spread=True
    )
    if PROTEIN not in datasets:
        return lines_df
    chromosome = delimited.field_column(PROTEIN_FILE, "chrom")
    return delimited.flag_lines(
        lines_df,
        (F.col("file_kind") == PROTEIN) & is_bad_chromosome(chromosome),
        delimited.BAD_CHROMOSOME,
        F.lit("a chromosome is neither a number nor X"),
    )


def _assign_entry_status(batch_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Validate the source of each entry in the batch and add `status`, `n_rows` and any `error`."""
    error = F.when(F.col("n_rows") == 0, "the source has no rows").when(
        F.col("verdict") != delimited.OK, F.concat_ws(": ", "verdict", "reason")
    )
    validation_df = delimited.validate_files(lines_df).select(
        "file_id", "n_rows", error.alias("error")
    )
    status = F.when(F.col("error").isNull(), WRITTEN).otherwise(FAILED)
    return batch_df.join(validation_df, "file_id").withColumn("status", status)


def _build_new_rows(
    lines_df: DataFrame,
    files_df: DataFrame,
    datasets: Sequence[str],
    lookups: Lookups,
    stored_df: DataFrame,
) -> DataFrame:
    """Return the harmonized rows of valid files, excluding assay partitions that already exist."""
    valid_files_df = files_df.filter(F.col("status") == WRITTEN)
    metadata_df = _hint_broadcast_if_small(
        valid_files_df.select("file_id", *STUDY_KEY, "file_name")
    )
    dfs_by_dataset = {}
    for dataset in datasets:
        source_df = delimited.typed_rows(lines_df, FORMATS[dataset])
        # Join file metadata last so the lookup shuffle carries a numeric ID instead of the names.
        dfs_by_dataset[dataset] = harmonize(
            dataset, source_df, lookups, ["file_id"]
        ).join(metadata_df, "file_id")
    if ASSAY in dfs_by_dataset:
        existing_df = stored_df.filter(F.col("layout") == SPLIT)
        dfs_by_dataset[ASSAY] = dfs_by_dataset[ASSAY].join(
            existing_df, list(PARTITION_KEY), "anti"
        )
    return reduce(DataFrame.unionByName, dfs_by_dataset.values())


def _count_rows_per_file(df: DataFrame) -> DataFrame:
    """Count the rows written and the rows dropped for a null chromosome, per file."""
    is_dropped = F.col("chr").isNull() & (F.col("dataset") != TRAIT)
    counts_df = df.groupBy("file_id").agg(
        F.count_if(~is_dropped), F.count_if(is_dropped)
    )
    return counts_df.toDF("file_id", *_COUNT_COLUMNS)


def _build_report(outcome: DataFrame) -> DataFrame:
    count_cols = (
        F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in _COUNT_COLUMNS
    )
    error = F.col("error").cast("string")
    return outcome.select("dataset", "entry", "study", "status", *count_cols, error)
