"""Readers for the input tables, each stored as `{data_dir}/{name}.parquet`.

Schemas are read from the files, so a missing column raises an error instead of yielding nulls.
"""

from pyspark.sql import DataFrame, SparkSession

from locuslake.operators.harmonize import Lookups
from locuslake.sources import manifests

# The assay catalog folder to load, and the lake's key prefix in the object listing.
ASSAY_FOLDER = "folder_a"
LAKE_PREFIX = "lake"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def lake_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "lake_rows")


def lookups(spark: SparkSession, data_dir: str) -> Lookups:
    return Lookups(
        allele_annotation=table(spark, data_dir, "allele_annotation"),
        build_mapping=table(spark, data_dir, "build_mapping"),
    )


def protein_level_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    proteins_df = manifests.protein_entries(table(spark, data_dir, "protein_manifest"))
    assays_df = manifests.assay_entries(
        table(spark, data_dir, "assay_catalog"), ASSAY_FOLDER
    )
    return proteins_df.unionByName(assays_df)


def all_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    traits_df = manifests.trait_entries(table(spark, data_dir, "trait_manifest"))
    return traits_df.unionByName(protein_level_entries(spark, data_dir))
