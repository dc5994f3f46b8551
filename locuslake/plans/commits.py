"""Crash-safe writes to the lake.

Overwriting partitions is not atomic, especially on an object store: a crash can leave a partition
missing or partially written. Each batch is therefore first staged in full as a write-ahead record.
If that record is still unresolved when the next job starts, the job completes the commit first.
"""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake import storage
from locuslake.operators.reconcile import compute_fingerprints, join_null_safe
from locuslake.schema import DATASETS, FLAT, PARTITION_KEY, SPLIT, STUDY_KEY
from locuslake.sources.lake import Lake
from locuslake.workspace import broadcast_if_small, staged

# Write-ahead record types: a batch's staged rows, and the target partitions of an ongoing move.
_PREPARED, MOVING = "prepared", "moving"
_RESOLVED_MARKER = "_SETTLED"


def write_ahead_record(
    lake: Lake, record_type: str, datasets: Sequence[str], rows: DataFrame
) -> AbstractContextManager[DataFrame]:
    """Stage `rows` in the lake for the duration of a `with` block, retaining them if it fails."""
    datasets_key = "+".join(quote(dataset, safe="") for dataset in sorted(datasets))
    return staged(rows, f"{lake.records_folder(record_type)}/{datasets_key}")


def list_unresolved_records(
    lake: Lake, record_type: str, datasets: Sequence[str]
) -> list[str]:
    """Return the paths of unresolved records left by failed writes to any of `datasets`."""
    folder = lake.records_folder(record_type)
    encoded_datasets = {quote(dataset, safe="") for dataset in datasets}
    return [
        record_path
        for datasets_key in storage.list_subfolders(folder)
        if encoded_datasets.intersection(datasets_key.split("+"))
        for record_path in storage.list_committed_tables(
            lake.spark, f"{folder}/{datasets_key}"
        )
        if not storage.expand_globs(lake.spark, [f"{record_path}/{_RESOLVED_MARKER}"])
    ]


def require_no_pending_commits(
    lake: Lake, datasets: Sequence[str] | None = None
) -> None:
    """Raise `RuntimeError` if partitions may be partially written and therefore unsafe to copy."""
    if any(
        list_unresolved_records(lake, record_type, datasets or DATASETS)
        for record_type in (_PREPARED, MOVING)
    ):
        raise RuntimeError(
            f"a job is writing {lake.root}, or has crashed and must be run again"
        )


def mark_resolved(lake: Lake, record_path: str) -> None:
    """Mark another run's write-ahead record as resolved, allowing its owner to delete it."""
    marker_path = f"{storage.unescape_glob(record_path)}/{_RESOLVED_MARKER}"
    file_system, hadoop_path = storage.resolve_hadoop_path(lake.spark, marker_path)
    file_system.createNewFile(hadoop_path)


def _write_layouts(lake: Lake, rows: DataFrame, layouts: dict[str, str]) -> None:
    for layout in (FLAT, SPLIT):
        output_df = rows if layout == FLAT else rows.filter(F.col("chr").isNotNull())
        lake.write(
            layout,
            output_df,
            [dataset for dataset in layouts if layouts[dataset] == layout],
        )


@contextmanager
def committing(
    lake: Lake, rows: DataFrame, layouts: dict[str, str]
) -> Iterator[DataFrame]:
    """Materialize `rows` once, yield them, and then write each dataset in its layout.

    The write overwrites the affected studies or partitions. Rows with a null chromosome are
    dropped from the split layout.
    """
    flat_datasets = [dataset for dataset, layout in layouts.items() if layout == FLAT]
    layout = F.when(F.col("dataset").isin(flat_datasets), FLAT).otherwise(SPLIT)
    with write_ahead_record(
        lake, _PREPARED, list(layouts), rows.withColumn("layout", layout)
    ) as staged_df:
        yield staged_df
        _write_layouts(lake, staged_df, layouts)


def commit(lake: Lake, rows: DataFrame, layouts: dict[str, str]) -> None:
    """Commit `rows` immediately. Use `committing` to access the staged rows as well."""
    with committing(lake, rows, layouts):
        pass


def _get_uncommitted_rows(
    lake: Lake, staged_df: DataFrame, datasets: Sequence[str]
) -> DataFrame:
    """Return the staged rows of every study or partition whose stored data does not match them."""
    unit_key = [*STUDY_KEY, "layout", "unit"]
    is_flat = F.col("layout") == FLAT

    def with_write_unit(rows: DataFrame) -> DataFrame:
        return rows.withColumn("unit", F.when(~is_flat, F.col("chr")))

    def fingerprint_partitions(rows: DataFrame) -> DataFrame:
        file_name_checksum = F.sum(F.hash("file_name").cast("decimal(20, 0)")).alias(
            "names"
        )
        return compute_fingerprints(
            rows, file_name_checksum, by=[*PARTITION_KEY, "layout"]
        )

    staged_df = with_write_unit(staged_df.filter(is_flat | F.col("chr").isNotNull()))
    files_df = join_null_safe(
        with_write_unit(lake.inventory(datasets)), staged_df[unit_key], unit_key, "semi"
    )
    mismatched_df = fingerprint_partitions(staged_df).subtract(
        fingerprint_partitions(lake.read_files(files_df, skip_damage=True))
    )
    return join_null_safe(
        staged_df,
        broadcast_if_small(with_write_unit(mismatched_df)[unit_key]),
        unit_key,
        "semi",
    )


def recover_interrupted_commits(lake: Lake, datasets: Sequence[str]) -> None:
    """Complete commits interrupted by a crash, without rewriting data that is already committed."""
    for record_path in list_unresolved_records(lake, _PREPARED, datasets):
        staged_df = lake.spark.read.parquet(record_path)
        if layouts := dict(staged_df.select("dataset", "layout").distinct().collect()):
            _write_layouts(
                lake, _get_uncommitted_rows(lake, staged_df, list(layouts)), layouts
            )
        mark_resolved(lake, record_path)
