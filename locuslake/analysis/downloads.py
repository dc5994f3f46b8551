"""Reports on the download log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locuslake.sources.delimited import header_names, format_property
from locuslake.sources.downloads import download_blocks, download_version, is_http_ok
from locuslake.sources.formats import FORMATS


def summarize_retry_status(downloads: DataFrame) -> DataFrame:
    """Summarize attempts per URL and whether the latest failed. Payload content isn't validated."""
    succeeded = F.col("succeeded")
    latest_attempt = F.max(
        F.struct("fetched_at", "download_id", "http_status", "succeeded")
    )
    has_body = F.coalesce(F.octet_length("payload"), F.lit(0)) > 0
    return (
        downloads.withColumn("succeeded", is_http_ok() & has_body)
        .groupBy("url")
        .agg(
            F.count("*").alias("n_attempts"),
            F.count_if(~succeeded).alias("n_failed"),
            latest_attempt["http_status"].alias("last_status"),
            latest_attempt["fetched_at"].alias("last_fetched_at"),
            F.max(F.when(succeeded, download_version()))["download_id"].alias(
                "last_good_id"
            ),
            (~latest_attempt["succeeded"]).alias("needs_retry"),
        )
    )


def _format_name_difference(names: Column, excluded_names: Column) -> Column:
    return F.array_join(F.sort_array(F.array_except(names, excluded_names)), ",")


def summarize_header_layouts(downloads: DataFrame) -> DataFrame:
    """List the distinct headers of files that fully decompress, with missing and extra columns."""
    formats = list(FORMATS.values())
    actual_names = F.col("names")
    required_names = format_property(formats, lambda fmt: fmt.headers)
    headers = (
        download_blocks(downloads, formats)
        .filter(F.col("text").isNull())
        .groupBy(F.col("file_id").alias("download_id"))
        .agg(
            F.collect_set(header_names(formats)).alias("seen"),
            F.count("problem").alias("faults"),
        )
        .filter(F.col("faults") == 0)
        .select("download_id", F.explode("seen").alias("names"))
    )
    return (
        headers.join(
            downloads.select("download_id", "file_kind", "fetched_at"), "download_id"
        )
        .groupBy("file_kind", F.array_join(actual_names, ",").alias("header"))
        .agg(
            F.count("*").alias("n_downloads"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            _format_name_difference(required_names, F.min(actual_names)).alias(
                "missing_names"
            ),
            _format_name_difference(F.min(actual_names), required_names).alias(
                "extra_names"
            ),
        )
    )
