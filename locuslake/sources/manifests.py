"""Normalize the publishers' study manifests into a single table of entries.

Each entry has `dataset`, `entry` (its line number or catalog ID, as a string), `src`, `study`,
`file_name` (the provenance recorded on its rows), `gene` and `is_first`. `study` is null if the
entry does not name one. If a study has duplicate entries, only the first is used.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from locuslake.functions.naming import assay_study, trait_study
from locuslake.schema import ASSAY, PROTEIN, STUDY_KEY, TRAIT
from locuslake.storage import literal_pattern


def _read_in_line_order(spark: SparkSession, path: str, separator: str) -> DataFrame:
    # multiLine makes the file non-splittable, so a single task numbers its lines in order.
    lines = spark.read.csv(
        literal_pattern(path), sep=separator, header=True, multiLine=True, escape='"'
    )
    if len(lines.inputFiles()) != 1:
        raise ValueError(f"a manifest must be one file: {path}")
    return lines.withColumn("line_no", F.monotonically_increasing_id() + 1)


def read_trait_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a TSV with a `path_https` column and add `line_no`."""
    return _read_in_line_order(spark, path, "\t").select("line_no", "path_https")


def read_protein_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with `urls`, `filename` and an optional `gene` column, and add `line_no`."""
    lines = _read_in_line_order(spark, path, ",")
    return lines.select("line_no", "urls", "filename", _gene(lines))


def read_assay_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet export of the catalog, accepting original or normalized column names."""
    column_mapping = {"id": "entry_id", "name": "entry_name", "parentId": "parent_id"}
    catalog = spark.read.parquet(literal_pattern(path)).withColumnsRenamed(
        column_mapping
    )
    return catalog.select(*column_mapping.values(), _gene(catalog))


def first_lines(manifest: DataFrame, count: int) -> DataFrame:
    """Return the first `count` lines for a trial load, including any that will be skipped later."""
    return manifest.orderBy("line_no").limit(count)


def _gene(manifest: DataFrame) -> Column:
    return (
        F.col("gene")
        if "gene" in manifest.columns
        else F.lit(None).cast("string").alias("gene")
    )


def _build_entries(
    manifest: DataFrame,
    dataset: str,
    order: str,
    src_col: str,
    study: Column,
    file_name: Column,
) -> DataFrame:
    has_study = F.col("study").isNotNull()
    row_num = F.row_number().over(Window.partitionBy("study").orderBy(order))
    return manifest.withColumn("study", study).select(
        F.lit(dataset).alias("dataset"),
        F.col(order).cast("string").alias("entry"),
        F.col(src_col).alias("src"),
        "study",
        F.when(has_study, file_name).alias("file_name"),
        _gene(manifest),
        (has_study & (row_num == 1)).alias("is_first"),
    )


def trait_entries(manifest: DataFrame) -> DataFrame:
    study = trait_study(F.col("path_https"))
    return _build_entries(
        manifest, TRAIT, "line_no", "path_https", study, F.col("study")
    )


def protein_entries(manifest: DataFrame) -> DataFrame:
    return _build_entries(
        manifest, PROTEIN, "line_no", "urls", F.col("filename"), F.col("filename")
    )


def _catalog_entries(catalog: DataFrame) -> DataFrame:
    name = F.col("entry_name")
    return _build_entries(
        catalog, ASSAY, "entry_id", "entry_id", assay_study(name), name
    )


def assay_entries(catalog: DataFrame, folder: str) -> DataFrame:
    """Return the entries in the given catalog folder."""
    return _catalog_entries(catalog.filter(F.col("parent_id") == folder))


def assay_entry(catalog: DataFrame, entry_id: str) -> DataFrame:
    """Return the catalog entry with the given ID, regardless of its folder."""
    return _catalog_entries(catalog.filter(F.col("entry_id") == entry_id))


def union_entries(entries: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, entries)


def deduplicate_studies(entries: DataFrame) -> DataFrame:
    """Return one row per study, keeping its first entry."""
    return entries.filter("is_first").select(*STUDY_KEY, "src", "file_name", "gene")
