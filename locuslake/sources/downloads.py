"""Read and validate the download log: one row per fetch attempt, with a binary payload."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locuslake.sources.delimited import OK, validate_files, parse_lines, typed_rows
from locuslake.sources.formats import FileFormat
from locuslake.sources.unpack import HTTP_ERROR, unpack_payloads
from locuslake.workspace import broadcast_if_small, materialize

DOWNLOAD_SCHEMA = (
    "download_id bigint, url string, file_kind string, file_name string, "
    "fetched_at timestamp, http_status int, payload binary"
)


def is_http_ok() -> Column:
    """Return whether the HTTP status is 200. The result is never null."""
    return F.col("http_status").eqNullSafe(200)


def download_version() -> Column:
    """Return a sort key that orders downloads from oldest to newest."""
    return F.struct("fetched_at", "download_id")


def _filter_by_kind(
    downloads_df: DataFrame, formats: Sequence[FileFormat]
) -> DataFrame:
    filtered_df = downloads_df.filter(
        F.col("file_kind").isin([fmt.kind for fmt in formats])
    )
    return filtered_df.withColumnRenamed("download_id", "file_id")


def download_blocks(
    downloads_df: DataFrame, formats: Sequence[FileFormat]
) -> DataFrame:
    """Unpack successful downloads of these formats into text blocks; `file_id` is the download ID."""
    return unpack_payloads(_filter_by_kind(downloads_df, formats).filter(is_http_ok()))


def download_lines(downloads_df: DataFrame, formats: Sequence[FileFormat]) -> DataFrame:
    return parse_lines(download_blocks(downloads_df, formats), formats)


def http_error_verdicts(
    downloads_df: DataFrame, formats: Sequence[FileFormat]
) -> DataFrame:
    """Return validation results for failed HTTP requests, in the schema of `validate_files`."""
    status = F.concat(F.lit("status "), F.col("http_status").cast("string"))
    return (
        _filter_by_kind(downloads_df, formats)
        .filter(~is_http_ok())
        .select(
            "file_id",
            "file_kind",
            F.lit(HTTP_ERROR).alias("verdict"),
            F.coalesce(status, F.lit("no answer")).alias("reason"),
            F.lit(None).cast("bigint").alias("n_rows"),
        )
    )


def get_download_verdicts(
    downloads_df: DataFrame, formats: Sequence[FileFormat]
) -> DataFrame:
    """Validate every download of the given formats in a single pass over the payloads."""
    file_results_df = validate_files(download_lines(downloads_df, formats))
    validation_df = file_results_df.unionByName(
        http_error_verdicts(downloads_df, formats)
    )
    return validation_df.withColumnRenamed("file_id", "download_id")


def read_downloads(downloads_df: DataFrame, file_format: FileFormat) -> DataFrame:
    """Read typed rows from the valid downloads of one format, skipping invalid files entirely.

    A file can fail validation on its last line, so the lines are parsed once and materialized,
    then anti-joined against only the IDs of the rejected files.
    """
    lines_df = materialize(download_lines(downloads_df, [file_format]))
    rejected_df = (
        validate_files(lines_df).filter(F.col("verdict") != OK).select("file_id")
    )
    valid_df = typed_rows(lines_df, file_format).join(
        broadcast_if_small(rejected_df), "file_id", "anti"
    )
    return valid_df.withColumnRenamed("file_id", "download_id")


def get_latest_valid_downloads(
    downloads_df: DataFrame, validation_df: DataFrame
) -> DataFrame:
    """Return `fetched_at` and `download_id` of the latest valid download per file kind and name."""
    valid_ids_df = validation_df.filter(F.col("verdict") == OK).select(
        F.col("file_id").alias("download_id")
    )
    return (
        downloads_df.join(valid_ids_df, "download_id", "semi")
        .groupBy("file_kind", "file_name")
        .agg(F.max(download_version()).alias("version"))
        .select("file_kind", "file_name", "version.*")
    )
