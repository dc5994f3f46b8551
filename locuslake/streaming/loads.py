"""Streaming jobs that incrementally load associations into a table.

Each micro-batch writes only newly arrived data.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from locuslake.operators.harmonize import harmonize_assay_rows, harmonize_trait_rows
from locuslake.schema import STANDARD_COLUMNS, STANDARD_TYPES
from locuslake.sources.delimited import validate_files, typed_rows
from locuslake.sources.downloads import (
    download_lines,
    get_latest_valid_downloads,
    download_version,
)
from locuslake.sources.formats import TRAIT_FILE
from locuslake.streaming.batches import BatchTable
from locuslake.streaming.runner import Schedule
from locuslake.workspace import (
    ScratchDirectory,
    broadcast_if_small,
    freeze,
    _hint_broadcast_if_small,
)

_ASSAY_TYPES = {"src": "string", **STANDARD_TYPES}
_VERSIONED_TYPES = {
    "file_name": "string",
    "fetched_at": "timestamp",
    "download_id": "bigint",
    **STANDARD_TYPES,
    "is_marker": "boolean",
}


def _assay_table(spark: SparkSession, output_path: str) -> BatchTable:
    return BatchTable(spark, output_path, _ASSAY_TYPES, ["chr"], ["pos"])


def harmonize_assay_batch(batch_df: DataFrame, build_mapping: DataFrame) -> DataFrame:
    """Harmonize a batch. If it is small, filter the mapping to its variants before any shuffle."""
    variant_ids = broadcast_if_small(batch_df.select("variant_id").distinct())
    rows = harmonize_assay_rows(
        batch_df, build_mapping.join(variant_ids, "variant_id", "semi")
    )
    return rows.filter(F.col("chr").isNotNull())


def append_assay_rows(
    assay_rows: DataFrame,
    build_mapping: DataFrame,
    output_path: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Harmonize streamed assay rows and write them exactly once to Parquet partitioned by `chr`."""
    table = _assay_table(assay_rows.sparkSession, output_path)
    return table.follow(
        assay_rows,
        schedule,
        lambda batch_df, _: harmonize_assay_batch(batch_df, build_mapping),
    )


def read_committed_assay_rows(spark: SparkSession, output_path: str) -> DataFrame:
    """Read all batches committed by `append_assay_rows`."""
    return _assay_table(spark, output_path).read().drop("batch")


@dataclass(frozen=True)
class LatestTraitFiles:
    """A versioned table that exposes only the latest valid download of each trait file.

    Each version is written once, with a marker row that records it even if it has no data rows.
    A file's latest marker determines which rows are current.
    """

    spark: SparkSession
    path: str

    def follow(self, downloads: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Update the table from a stream of downloads, which may arrive out of order."""
        return self._table.follow(downloads, schedule, self._newer_versions)

    def versions(self) -> DataFrame:
        """Return each file's current version and `batch`. Other batch directories are obsolete."""
        latest = F.max(F.struct("fetched_at", "download_id", "batch")).alias("newest")
        markers = self._table.read().filter("is_marker")
        return markers.groupBy("file_name").agg(latest).select("file_name", "newest.*")

    def rows(self) -> DataFrame:
        current = broadcast_if_small(self.versions().select("batch", "download_id"))
        data_rows = (
            self._table.read()
            .filter("NOT is_marker")
            .join(current, current.columns, "semi")
        )
        return data_rows.select("download_id", *STANDARD_COLUMNS, "file_name")

    @property
    def _table(self) -> BatchTable:
        sort_columns = ("download_id", "chr", "pos")
        return BatchTable(
            self.spark, self.path, _VERSIONED_TYPES, ["is_marker"], sort_columns
        )

    def _newer_versions(
        self, downloads: DataFrame, scratch: ScratchDirectory
    ) -> DataFrame:
        """Return data and marker rows for valid downloads newer than any stored version."""
        lines = scratch.table(download_lines(downloads, [TRAIT_FILE]))
        incoming = get_latest_valid_downloads(downloads, validate_files(lines)).drop(
            "file_kind"
        )
        existing = self.versions().select("file_name", download_version().alias("held"))
        markers = freeze(
            incoming.join(existing, "file_name", "left")
            .filter(F.col("held").isNull() | (download_version() > F.col("held")))
            .drop("held")
        )
        parsed_rows = typed_rows(lines, TRAIT_FILE).withColumnRenamed(
            "file_id", "download_id"
        )
        rows = harmonize_trait_rows(parsed_rows, ["download_id"]).filter(
            F.col("chr").isNotNull()
        )
        return (
            rows.join(_hint_broadcast_if_small(markers), "download_id")
            .unionByName(markers, allowMissingColumns=True)
            .withColumn("is_marker", F.col("chr").isNull())
        )
