"""Shared column expressions and join helpers for document operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locuslake.workspace import broadcast_if_small, _hint_broadcast_if_small

# Composite key that identifies a document even if ids are null or duplicated. Only duplicate rows
# share a key.
DOCUMENT_KEY = ["doc_key", "text_key"]


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name), F.lit(""))


def valid_text(col_name: str = "text") -> Column:
    """Return text that Python can decode: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(text_or_empty(col_name))


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def key_columns() -> list[Column]:
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text_or_empty())).alias(
            "doc_key"
        ),
        F.hash(text_or_empty()).alias("text_key"),
    ]


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select the key columns and nest the input in a `row` struct to avoid name collisions."""
    return documents.select(*key_columns(), F.struct("*").alias("row"))


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose key is not in `rejected`, preserving all columns."""
    rejected_keys = broadcast_if_small(rejected.select(DOCUMENT_KEY))
    return (
        to_keyed_rows(documents)
        .join(rejected_keys, DOCUMENT_KEY, "left_anti")
        .select("row.*")
    )


def join_summary(
    df: DataFrame, summary: DataFrame, join_key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a materialized summary with one narrow row per key.

    The summary is broadcast if its row count is small enough. Otherwise each side is shuffled
    separately, which lets adaptive query execution (AQE) split the skewed partitions.
    """
    return df.join(_hint_broadcast_if_small(summary), join_key, how)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`.

    Inside a lambda, Spark would otherwise re-evaluate it for every array element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]
