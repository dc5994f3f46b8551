"""Pack tokenized documents into training sequences, splitting only those that exceed the capacity.

Spark computes a histogram of piece lengths, `packing_plan` turns it into packing patterns, and a
join on length and rank assigns each piece to a slot. The plan therefore covers the whole corpus,
while no task has to hold more than a subset of the pieces of one length.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locuslake.llm import arrays
from locuslake.llm.corpus import doc_id, join_summary, valid_text
from locuslake.llm.packing_plan import PackingPattern, plan_sequences
from locuslake.llm.shipping import distribute_package
from locuslake.llm.vocabulary import read_tokenizer, shared_encoder
from locuslake.workspace import MAX_BROADCAST_ROWS, materialize

SEQUENCE_CAPACITY = 2048
PIECES_PER_BUCKET = 128

# A single task sums the bucket counts for each length, so past this limit buckets grow in size.
_MAX_BUCKETS = 100_000
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "n_pieces",
    "each",
    "first_sequence",
    "first_offset",
)
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def _split_batches(
    batches: Iterable[pa.RecordBatch], definition: str, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for rows in arrays.iter_text_blocks(batches):
        token_ids, offsets = shared_encoder(definition).encode(rows["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        n_tokens = np.diff(offsets) + 1
        n_pieces = -(-n_tokens // capacity)
        piece_indices = arrays.indices_within_segments(n_pieces)
        lengths = np.minimum(
            np.repeat(n_tokens, n_pieces) - piece_indices * capacity, capacity
        )
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"].take(
                    np.repeat(np.arange(len(rows)), n_pieces)
                ),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": arrays.to_binary(token_ids, arrays.lengths_to_offsets(lengths)),
            }
        )


def split_into_pieces(
    documents: DataFrame,
    tokenizer: str | None = None,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into pieces of up to `capacity` tokens.

    Returns `doc_id`, the zero-based `piece` index, its `start` token offset, `length`, and the
    token `ids` as little-endian uint32. Only a document's last piece can be shorter than
    `capacity`. A null or empty text yields just `end_id`, and long texts are not truncated. Null
    and duplicate document ids pass through, and duplicate rows each produce their own pieces.
    Empty input returns no rows, and other columns are ignored regardless of name.
    """
    distribute_package(documents.sparkSession)
    split = partial(
        _split_batches,
        definition=read_tokenizer(tokenizer),
        capacity=capacity,
        end_id=end_id,
    )
    return documents.select(doc_id(), valid_text().alias("text")).mapInArrow(
        split, _PIECES_SCHEMA
    )


def _build_slot_table(patterns: Sequence[PackingPattern]) -> pa.Table:
    """Map ranges of piece ranks to sequences and offsets, with one row per pattern and length."""
    next_rank, n_sequences, slots = Counter(), 0, []
    for lengths, n_repeats in patterns:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    per_sequence * n_repeats,
                    per_sequence,
                    n_sequences,
                    offset,
                )
            )
            next_rank[length] += per_sequence * n_repeats
            offset += per_sequence * length
        n_sequences += n_repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))


def _rank_within_length(
    rows: DataFrame, histogram: dict[int, int], bucket_size: int
) -> DataFrame:
    """Rank the pieces of each length from 0, salting frequent lengths to avoid skew."""
    lengths, counts = np.array(list(histogram.items()), np.int64).reshape(-1, 2).T
    # Safe to broadcast: at most one row for each length up to the capacity.
    n_buckets = pa.table(
        {
            "length": lengths,
            "n_lots": np.minimum(counts // bucket_size + 1, _MAX_BUCKETS),
        }
    )
    salted = rows.join(
        F.broadcast(rows.sparkSession.createDataFrame(n_buckets)), "length"
    )
    salted = salted.withColumn("lot", F.pmod("draw", "n_lots"))
    preceding_buckets = (
        Window.partitionBy("length")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = materialize(
        salted.groupBy("length", "lot")
        .count()
        .select(
            "length",
            "lot",
            F.coalesce(F.sum("count").over(preceding_buckets), F.lit(0)).alias(
                "before"
            ),
        )
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lot").orderBy("draw")
    )
    with_offsets = join_summary(salted, bucket_offsets, ["length", "lot"])
    return with_offsets.select(
        "row", "length", (F.col("before") + rank_in_bucket - 1).alias("rank")
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    bucket_size: int = PIECES_PER_BUCKET,
) -> DataFrame:
    """Bin-pack rows by `length`, adding `sequence_id` and `offset` and aiming for few sequences.

    Sequences are numbered from 0 and have no gaps. Pieces of equal length are ordered by a hash of
    their columns, so the result is deterministic. Duplicate rows each get their own slot. Existing
    `sequence_id` and `offset` columns are replaced. Raises `ValueError` if a length is null or not
    between 1 and `capacity`. Empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length = F.col("length").cast("long")
    rank = F.col("rank")
    rows = materialize(
        pieces.select(
            F.when(length.between(1, capacity), length).alias("length"),
            F.xxhash64(F.struct("*")).alias("draw"),
            F.struct("*").alias("row"),
        )
    )
    histogram = dict(rows.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    plan = _build_slot_table(plan_sequences(histogram, capacity))
    slots = pieces.sparkSession.createDataFrame(plan)
    return (
        _rank_within_length(rows, histogram, bucket_size)
        .join(
            F.broadcast(slots) if len(plan) <= MAX_BROADCAST_ROWS else slots, "length"
        )
        .withColumn("rank", rank - F.col("first_rank"))
        .filter(rank.between(0, F.col("n_pieces") - 1))
        .select(
            "row.*",
            F.expr("first_sequence + rank div each").alias("sequence_id"),
            F.expr("first_offset + rank % each * length").alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with `ids`, `doc_ids` and `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
