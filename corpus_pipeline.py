"""Pipeline that turns raw documents into packed training sequences using `locuslake.llm`.

Each stage reads the previous stage's output and is materialized before the next one starts. All
stages except the last preserve the input schema, including extra columns of any name. Every stage
processes texts without truncation, preserves nulls in other columns, and returns no rows for
empty input. `sf_dir` is the directory containing `documents.parquet` and `benchmark.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locuslake.llm import decontamination, minhash, packing, quality, repeats
from locuslake.queries.tables import table
from locuslake.workspace import ScratchDirectory, materialize, repartition_if_small


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Keep duplicates."""
    return quality.drop_low_quality(repartition_if_small(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Identical rows are deduplicated too. Rows with null text, no words or no id are kept.
    """
    return minhash.drop_near_duplicates(repartition_if_small(docs))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and recompute `n_chars`.

    Documents that become empty are dropped, including long duplicate rows. Texts that were already
    null or empty are kept.
    """
    deduplicated = repeats.remove_repeats(repartition_if_small(docs))
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain at least half of a benchmark item. Keep null and empty texts."""
    benchmark = table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(repartition_if_small(docs), benchmark)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and return their token ids and positions in 2048-token sequences.

    A null or empty text produces one piece containing only the end token.
    """
    pieces = packing.split_into_pieces(repartition_if_small(docs))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Intermediate tables are deleted at the end."""
    *filter_stages, (_, final_stage) = STAGES
    docs = table(spark, sf_dir, "documents")
    with ScratchDirectory(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
