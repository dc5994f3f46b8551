"""Read the two variant lookup tables, selecting only the columns needed for harmonization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locuslake.sources.delimited import OK, validate_files, parse_lines, typed_rows
from locuslake.sources.formats import ANNOTATION_FILE
from locuslake.sources.origin import Origin
from locuslake.sources.unpack import unpack_sources
from locuslake.storage import literal_pattern, qualify_path
from locuslake.workspace import materialize


class SourceError(RuntimeError):
    """Raised when a required source file is missing or invalid."""


def read_allele_annotation(spark: SparkSession, path: str) -> DataFrame:
    """`variant_name` and `effect_allele_freq` from the publisher's ragged gzip TSV.

    The file is inflated once into a Parquet table, which every later join reads in parallel.
    That takes one task a long time, so a `.parquet` table saved from an earlier call is taken too.
    """
    if path.rstrip("/").endswith(".parquet"):
        column_mapping = {field.header: field.name for field in ANNOTATION_FILE.fields}
        annotation_df = spark.read.parquet(literal_pattern(path)).withColumnsRenamed(
            column_mapping
        )
        return annotation_df.select(*ANNOTATION_FILE.types)
    source_df = spark.range(1).select(
        F.col("id").alias("file_id"),
        F.lit(ANNOTATION_FILE.kind).alias("file_kind"),
        F.lit(qualify_path(spark, path)).alias("src"),
    )
    blocks = unpack_sources(source_df, Origin(), readers=1)
    lines = materialize(parse_lines(blocks, [ANNOTATION_FILE], allow_non_finite=True))
    validation = validate_files(lines).first()
    if validation.verdict != OK:
        raise SourceError(f"{path}: {validation.verdict}: {validation.reason}")
    return typed_rows(lines, ANNOTATION_FILE).select(*ANNOTATION_FILE.types)


def read_build_mapping(spark: SparkSession, path: str) -> DataFrame:
    """Read `variant_id`, `rsid` and `pos38` from Parquet. The key column may also be named `ID`."""
    mapping_df = spark.read.parquet(literal_pattern(path))
    return mapping_df.withColumnsRenamed({"ID": "variant_id", "POS38": "pos38"}).select(
        "variant_id", "rsid", F.col("pos38").cast("bigint")
    )


def preview(lookup_df: DataFrame, count: int = 5) -> DataFrame:
    """Return the first `count` rows, sorted by all columns so the result is deterministic."""
    return lookup_df.orderBy(*map(F.asc_nulls_last, lookup_df.columns)).limit(count)
