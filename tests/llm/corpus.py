"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu é ñ".split()
# Column names that the operators use internally.
CLASHING_COLUMNS = "row doc_key text_key kept n n_words part block length start offset anchor score".split()


def random_words(seed: int, n: int) -> list[str]:
    """Generate `n` random words, with few duplicates within a text or across seeds."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=4)) for _ in range(n)]


def random_prose(seed: int, n: int) -> str:
    """Generate about `n` words of sentence-like text."""
    words = random_words(seed, n * 3 // 4)
    sentences = (
        f"The {a} of {b} {c} {d} {e} {f}."
        for a, b, c, d, e, f in zip(*[iter(words)] * 6)
    )
    return "\n".join(sentences)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blank and very long texts, a duplicate, and an ID with two texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (None, None),
        (None, random_prose(9004, 80)),
        (9005, random_prose(9005, 80)),
        (9005, random_prose(9005, 80)),
        (9006, random_prose(9006, 80)),
        (9006, random_prose(9007, 80)),
        (9008, random_prose(9008, 40_000)),
        (-9009, "ÉCOLE École\xa0x 中文 😀"),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("mine")))


def make_documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with internal names."""
    ids, texts = ([row[index] for row in rows] for index in (0, 1))
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_clashing_columns(spark.createDataFrame(table).repartition(3))
