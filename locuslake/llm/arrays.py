"""Vectorized helpers for processing Arrow record batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

# Bytes of text a task processes at a time. This bounds memory usage regardless of input size.
BLOCK_BYTES = 4 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the last segment's end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def indices_within_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given consecutive segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each slice of `values` between consecutive offsets into one binary value."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * values.itemsize).cast(
        pa.int32()
    )
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_offsets) - 1,
        [None, byte_offsets.buffers()[1], data_buffer],
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into flat values and offsets. Inverse of `to_binary`."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def _block_numbers(column: pa.Array, max_bytes: int) -> np.ndarray:
    return lengths_to_offsets(pc.binary_length(column).to_numpy())[:-1] // max_bytes


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most `max_bytes` of `text`, not counting each slice's last row."""
    for batch in batches:
        block_starts = run_starts(_block_numbers(batch["text"], max_bytes))
        for start, end in pairwise([*block_starts, len(batch)]):
            yield batch.slice(start, end - start)
    # The Python worker is reused across tasks and would otherwise retain its peak memory.
    pa.default_memory_pool().release_unused()


def map_group_batches(
    df: DataFrame,
    group_key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to blocks of about `max_bytes` of `text` without splitting any group.

    Intended for many small groups, where the overhead of one call per group would dominate. The
    caller must ensure that group sizes are bounded.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = None
        for batch in batches:
            combined = batch if pending is None else pa.concat_batches([pending, batch])
            group_starts = run_starts(combined[group_key].to_numpy())
            block_starts = group_starts[
                run_starts(_block_numbers(combined["text"], max_bytes)[group_starts])
            ]
            for start, end in pairwise(block_starts):
                yield func(combined.slice(start, end - start))
            pending = combined.slice(block_starts[-1]) if len(combined) else None
        if pending is not None:
            yield func(pending)

    return (
        df.repartition(group_key)
        .sortWithinPartitions(group_key)
        .mapInArrow(process_partition, schema)
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to 64-bit hashes so that `mix_hashes(a) + b` is order-dependent."""
    mixed = hashes * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values by repeatedly doubling the span.

    The two spans combined in a step may overlap.
    """
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `width` values."""
    values_u64 = values.astype(np.uint64, copy=False)
    return mix_hashes(
        reduce_sliding_windows(
            values_u64, width, lambda left, right: mix_hashes(left) + right
        )
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    Text i is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`.
    """

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def split(texts: pa.StringArray) -> "Words":
        """Split on runs of space, tab, line feed, vertical tab, form feed and carriage return."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        words = Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.offsets.to_numpy(),
        )
        return words.respelled(words.vocabulary)

    def respelled(self, vocabulary: pa.StringArray) -> "Words":
        """Return a copy that uses `vocabulary`, dropping words that map to an empty string."""
        is_empty = pc.binary_length(vocabulary).to_numpy() == 0
        empty_indices = np.flatnonzero(is_empty[self.codes])
        offsets = self.offsets - np.searchsorted(empty_indices, self.offsets)
        return Words(vocabulary, np.delete(self.codes, empty_indices), offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        return self.vocabulary_hashes()[self.codes]
