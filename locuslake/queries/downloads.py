"""Queries on the download log. Most have no reference SQL, since SQL can't decompress payloads."""

from pyspark.sql import DataFrame, SparkSession

from locuslake.analysis.downloads import (
    summarize_header_layouts,
    summarize_retry_status,
)
from locuslake.plans.downloaded import load_downloads
from locuslake.queries.tables import lookups, table
from locuslake.sources.downloads import get_download_verdicts, read_downloads
from locuslake.sources.formats import ANNOTATION_FILE, ASSAY_FILE, FORMATS, TRAIT_FILE
from locuslake.workspace import make_unique_path


def scan_gzip_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every valid trait download into typed rows, regardless of column order."""
    return read_downloads(table(spark, data_dir, "downloads"), TRAIT_FILE).drop(
        "member_name"
    )


def scan_ragged_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the key and allele frequency from every valid annotation download, allowing ragged rows."""
    rows = read_downloads(table(spark, data_dir, "downloads"), ANNOTATION_FILE)
    return rows.drop("member_name").withColumnRenamed("effect_allele_freq", "eaf")


def scan_tar_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all gzip members of every valid assay archive into typed rows."""
    return read_downloads(table(spark, data_dir, "downloads"), ASSAY_FILE)


def validate_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each download produced a valid file and, if not, why."""
    validation_results = get_download_verdicts(
        table(spark, data_dir, "downloads"), list(FORMATS.values())
    )
    return validation_results.drop("reason")


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header layouts received from publishers and their drift from the expected schema."""
    return summarize_header_layouts(table(spark, data_dir, "downloads"))


def load_downloaded_studies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Harmonize the latest valid download of each file into one table and read it back."""
    downloads = table(spark, data_dir, "downloads")
    output = output or make_unique_path(spark, "downloaded-studies")
    return load_downloads(downloads, lookups(spark, data_dir), output).associations


def download_retry_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize download attempts per URL and flag the URLs that need a retry."""
    return summarize_retry_status(table(spark, data_dir, "downloads"))


DOWNLOAD_RETRY_STATUS_SQL = """
SELECT url, count(*) AS n_attempts, count(*) FILTER (NOT succeeded) AS n_failed,
       last(http_status ORDER BY fetched_at, download_id) AS last_status,
       max(fetched_at) AS last_fetched_at,
       last(download_id ORDER BY fetched_at, download_id) FILTER (succeeded) AS last_good_id,
       NOT last(succeeded ORDER BY fetched_at, download_id) AS needs_retry
FROM (SELECT *, coalesce(http_status = 200 AND octet_length(payload) > 0, false) AS succeeded
      FROM downloads)
GROUP BY url
"""
