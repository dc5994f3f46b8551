"""Load studies from the download log, which stores file contents as bytes."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.functions.chromosomes import is_bad_chromosome
from locuslake.operators.harmonize import Lookups, harmonize
from locuslake.schema import DATASETS, STANDARD_TYPES
from locuslake.sources.delimited import BAD_CHROMOSOME, OK, validate_files, typed_rows
from locuslake.sources.downloads import (
    download_lines,
    get_latest_valid_downloads,
    http_error_verdicts,
)
from locuslake.sources.formats import FORMATS, PROTEIN_FILE
from locuslake.sources.partitioned import PartitionedTable
from locuslake.workspace import broadcast_if_small, freeze, save_table, staged

_OUTPUT_TYPES = {"dataset": "string", **STANDARD_TYPES, "file_name": "string"}


class DownloadLoadResult(NamedTuple):
    """The two output tables of `load_downloads`, read back from storage."""

    associations: DataFrame
    rejected: DataFrame


def load_downloads(
    downloads_df: DataFrame, lookups: Lookups, output_path: str
) -> DownloadLoadResult:
    """Harmonize the latest valid download of each file into `{output_path}/associations`.

    The table is partitioned by dataset and chromosome; rows with a null chromosome are dropped.
    `{output_path}/rejected` records the reason for each rejected download. A protein file with an
    invalid chromosome is still the publisher's current version, so there is no fallback to an
    older download.
    """
    formats = [FORMATS[dataset] for dataset in DATASETS]
    table = PartitionedTable(
        downloads_df.sparkSession,
        f"{output_path}/associations",
        _OUTPUT_TYPES,
        ("dataset", "chr"),
        ("pos",),
    )
    with staged(download_lines(downloads_df, formats)) as lines_df:
        validation_df = freeze(validate_files(lines_df))
        bad_chromosome_df = freeze(
            typed_rows(lines_df, PROTEIN_FILE)
            .filter(is_bad_chromosome(F.col("chrom")))
            .groupBy("file_id")
            .agg(F.concat(F.lit("no number for "), F.min("chrom")).alias("reason"))
            .withColumns(
                {
                    "file_kind": F.lit(PROTEIN_FILE.kind),
                    "verdict": F.lit(BAD_CHROMOSOME),
                }
            )
        )
        latest_valid_df = broadcast_if_small(
            get_latest_valid_downloads(downloads_df, validation_df)
            .selectExpr("download_id AS file_id", "file_kind AS dataset", "file_name")
            .join(bad_chromosome_df, "file_id", "anti")
        )
        harmonized_dfs = (
            harmonize(
                file_format.kind,
                typed_rows(lines_df, file_format).join(latest_valid_df, "file_id"),
                lookups,
                ["dataset", "file_name"],
            )
            for file_format in formats
        )
        table.create(
            reduce(DataFrame.unionByName, harmonized_dfs).filter(
                F.col("chr").isNotNull()
            )
        )
    rejected_df = (
        validation_df.filter(F.col("verdict") != OK)
        .unionByName(http_error_verdicts(downloads_df, formats))
        .drop("n_rows")
        .unionByName(bad_chromosome_df)
        .withColumnRenamed("file_id", "download_id")
    )
    return DownloadLoadResult(
        table.read(), save_table(rejected_df, f"{output_path}/rejected")
    )
