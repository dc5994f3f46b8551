"""Text queries over a directory of `documents`, `benchmark`, `pages` and `conversations` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locuslake.llm import (
    chat,
    decontamination,
    extraction,
    language_model,
    minhash,
    packing,
    quality,
    repeats,
    token_counts,
    warc,
)
from locuslake.queries.tables import table
from locuslake.workspace import make_unique_path, repartition_if_small

WARC_RECORDS_SQL = """
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
    marked AS (
        SELECT *, if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id)
                  AS response
        FROM payloads
    )
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           if(response = page_id, 'response', 'revisit') AS record_type,
           nullif(response, page_id) AS refers_to
    FROM marked
"""


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model, holding out about one in seven from training."""
    is_training = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return language_model.score_documents(
        _read_documents(spark, data_dir), is_training
    ).scores


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    pieces = packing.split_into_pieces(_read_documents(spark, data_dir))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    benchmark = table(spark, data_dir, "benchmark")
    contamination = decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark
    )
    n_tiles = F.coalesce(F.array_size("tiles"), F.lit(0)).cast("long")
    return contamination.withColumn("n_tiles", n_tiles).drop("tiles")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main signals, probability of being good, and failed rules."""
    return quality.evaluate_quality(_read_documents(spark, data_dir)).verdicts.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
        "n_insults",
        F.array_join("objections", ",").alias("objections"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.85."""
    return minhash.cluster_near_duplicates(
        _read_documents(spark, data_dir), minhash.MinHashConfig(percent=85)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = table(spark, data_dir, "pages")
    model = extraction.train_extractor(unlabelled=pages)
    return extraction.extract_main_text(repartition_if_small(pages), model)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the sequence capacity."""
    counts = token_counts.count_tokens(_read_documents(spark, data_dir))
    return counts.withColumn(
        "over_limit", F.col("n_tokens") > packing.SEQUENCE_CAPACITY
    )


def warc_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files in the shared directory and read back the record metadata."""
    warc_dir = make_unique_path(spark, "warc")
    warc.write_warc(table(spark, data_dir, "pages"), warc_dir)
    return warc.read_warc(spark, warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each conversation into valid turns, render it, and report the repairs applied."""
    return chat.format_chats(table(spark, data_dir, "conversations")).drop("steps")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated spans of 200 bytes or more, and hash the rest."""
    return repeats.find_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("remaining")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )
