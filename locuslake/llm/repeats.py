"""Exact substring deduplication of a corpus using sharded suffix arrays.

A *window* is `min_bytes` consecutive bytes of a document. Its *anchor* (minimizer) is its
fixed-length substring with the smallest hash, so equal windows have equal anchors. Consecutive
windows with the same anchor form a *segment*, and segments are sharded by anchor. A shard's suffix
array therefore covers all occurrences of its windows, and no match is lost between shards.

Three optimizations keep shards small: segments with a unique anchor are skipped, identical segments
are deduplicated and counted, and the segments of a skewed anchor are split again on longer anchors.

Shards return the *unique* windows. Each belongs to a single document, so a passage with a billion
copies is only ever aggregated, never joined.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locuslake.llm import arrays
from locuslake.llm.corpus import (
    DOCUMENT_KEY,
    doc_id,
    key_columns,
    to_keyed_rows,
    bind_once,
    text_or_empty,
)
from locuslake.llm.suffix_array import build_permuted_lcp_array, build_suffix_array
from locuslake.workspace import ScratchDirectory, _hint_broadcast_if_small, materialize

MIN_REPEAT_BYTES = 200
# Small enough for a shard to be sorted within the CPU cache.
SHARD_BYTES = 1 << 18

_HASH_BATCH_SIZE = 1 << 15
_MAX_SEGMENT_WINDOWS = 256
_LOCAL_BYTES = 8192
_MAX_LOCAL_SEGMENTS = 16
_POSITION_MASK = np.uint64((1 << 32) - 1)
_SEPARATOR = 0xFF
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

_RANGES_SCHEMA = "doc_key long, text_key int, start int, end int"
_ANCHORS_SCHEMA = f"{_RANGES_SCHEMA}, anchor long, n long"
_SEGMENTS_SCHEMA = (
    "doc_key long, text_key int, start int, anchor long, n long, text binary"
)


class _Segments(NamedTuple):
    """Per-segment arrays: source row, window range, anchor hash and anchor occurrence count."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    n_anchors: np.ndarray


def _find_anchor_changes(
    data: np.ndarray, window: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes, and the new anchor hashes."""
    batch_results = []
    for base in range(0, len(data) - window + 1, _HASH_BATCH_SIZE):
        hashes = arrays.window_hashes(
            data[base : base + _HASH_BATCH_SIZE + window - 1], width
        )
        packed = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
        minima = arrays.reduce_sliding_windows(packed, window - width + 1, np.minimum)
        starts = arrays.run_starts(minima)
        positions = (minima[starts] & _POSITION_MASK).astype(np.int64)
        batch_results.append(
            (starts + base, positions + base, hashes[positions].view(np.int64))
        )
    starts, positions, anchors = map(np.concatenate, zip(*batch_results))
    changes = arrays.run_starts(positions)
    return starts[changes], anchors[changes]


def _split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, width: int
) -> _Segments:
    """Split each text into segments, independently of the other texts in the batch."""
    text_starts = offsets[:-1]
    limits = offsets[1:] - window + 1
    if not (text_starts < limits).any():
        return _Segments(*np.empty((5, 0), np.int64))
    changes, anchors = _find_anchor_changes(data, window, width)
    starts = np.union1d(changes, text_starts[text_starts < limits])
    rows = np.searchsorted(offsets, starts, "right") - 1
    starts, rows = starts[starts < limits[rows]], rows[starts < limits[rows]]
    ends = np.minimum(np.append(starts[1:], len(data)), limits[rows])
    anchors = anchors[np.searchsorted(changes, starts, "right") - 1]

    # In periodic text the same anchor recurs every few bytes, so merge such runs.
    runs = np.union1d(arrays.run_starts(anchors), arrays.run_starts(rows))
    run_offsets = np.repeat(starts[runs], np.diff(runs, append=len(starts)))
    first = arrays.run_starts(starts - (starts - run_offsets) % _MAX_SEGMENT_WINDOWS)
    n_anchors = np.diff(first, append=len(starts))
    base = offsets[rows[first]]
    bounds = starts[first] - base, ends[first + n_anchors - 1] - base
    return _Segments(rows[first], *bounds, anchors[first], n_anchors)


def _build_range_columns(
    batch: pa.RecordBatch, row_indices: np.ndarray, start: np.ndarray, end: np.ndarray
) -> dict:
    keys = {name: batch[name].take(row_indices) for name in DOCUMENT_KEY}
    return keys | {"start": start.astype(np.int32), "end": end.astype(np.int32)}


def _list_anchors(
    batches: Iterable[pa.RecordBatch], window: int, width: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.iter_text_blocks(batches):
        segments = _split_into_segments(
            *arrays.from_binary(batch["text"], np.uint8), window, width
        )
        ranges = _build_range_columns(batch, segments.row, segments.start, segments.end)
        yield pa.record_batch(
            ranges | {"anchor": segments.anchor, "n": segments.n_anchors}
        )


def _is_known_unique(
    batch: pa.RecordBatch, offsets: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions inside a window range already known to be unique."""

    def count_bounds_reached(column: str) -> np.ndarray:
        bounds = batch[column]
        bases = np.repeat(offsets[:-1], bounds.value_lengths().fill_null(0).to_numpy())
        return np.searchsorted(bases + bounds.flatten().to_numpy(), positions, "right")

    return count_bounds_reached("starts") > count_bounds_reached("ends")


def _extract_segments(
    batches: Iterable[pa.RecordBatch], window: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the segments not yet known to be unique.

    Each input text begins at offset `start` in its document and occurs `n` times.
    """
    # A window as long as its anchor is its own segment, so the output can far exceed the input.
    for batch in arrays.iter_text_blocks(
        batches, arrays.BLOCK_BYTES * (window - width + 1) // window
    ):
        data, offsets = arrays.from_binary(batch["text"], np.uint8)
        segments = _split_into_segments(data, offsets, window, width)
        is_candidate = ~_is_known_unique(
            batch, offsets, offsets[segments.row] + segments.start
        )
        row, start, end, anchor, _ = (field[is_candidate] for field in segments)
        bounds = zip(
            (offsets[row] + start).tolist(), (offsets[row] + end + window - 1).tolist()
        )
        content = data.tobytes()
        yield pa.record_batch(
            {name: batch[name].take(row) for name in DOCUMENT_KEY}
            | {
                "start": (batch["start"].to_numpy()[row] + start).astype(np.int32),
                "anchor": anchor,
                "n": batch["n"].take(row),
                "text": pa.array([content[lo:hi] for lo, hi in bounds], pa.binary()),
            }
        )


def _distinct_segments(texts: DataFrame, window: int, width: int) -> DataFrame:
    """Deduplicate segments, keeping the total count and a position from the lowest `doc_key`."""
    segments = texts.mapInArrow(
        partial(_extract_segments, window=window, width=width), _SEGMENTS_SCHEMA
    )
    position_aggs = (
        F.min_by(name, "doc_key").alias(name) for name in (*DOCUMENT_KEY, "start")
    )
    return segments.groupBy("anchor", "text").agg(F.sum("n").alias("n"), *position_aggs)


def _with_shard_keys(segments: DataFrame) -> DataFrame:
    """Add the shard key `home`, a hash of the text region where each anchor first occurs.

    Adjacent segments overlap by most of their length, so co-locating them lets them share bytes.
    An anchor with many segments is used as its own shard key, which limits skew.
    """
    anchor_window = Window.partitionBy("anchor")
    first_region = F.min(
        F.struct(*DOCUMENT_KEY, F.floor(F.col("start") / _LOCAL_BYTES))
    ).over(anchor_window)
    is_rare = F.count("*").over(anchor_window) <= _MAX_LOCAL_SEGMENTS
    shard_key = F.when(is_rare, F.xxhash64(first_region)).otherwise(F.col("anchor"))
    return segments.withColumn("home", shard_key)


def _find_unique_ranges_in_shard(
    segments: pa.RecordBatch, window: int
) -> pa.RecordBatch:
    """Return the ranges of windows that occur exactly once in a shard's segments."""
    segments = segments.sort_by(
        [(name, "ascending") for name in (*DOCUMENT_KEY, "start")]
    )
    content, offsets = arrays.from_binary(segments["text"], np.uint8)
    doc_keys, text_keys, positions = (
        segments[name].to_numpy() for name in (*DOCUMENT_KEY, "start")
    )
    n_windows = np.diff(offsets) - window + 1
    # Store the overlap between contiguous segments once, as part of the later segment.
    is_contiguous = (np.diff(doc_keys) == 0) & (np.diff(text_keys) == 0)
    is_contiguous &= np.diff(positions) == n_windows[:-1]
    lengths = n_windows + window * np.append(~is_contiguous, True)
    local_indices = arrays.indices_within_segments(lengths)
    delimited = np.insert(content, offsets[1:], _SEPARATOR)
    data = delimited[
        np.repeat(offsets[:-1] + np.arange(len(lengths)), lengths) + local_indices
    ]
    offsets = arrays.lengths_to_offsets(lengths)
    # Weight each window by its occurrence count, capped at 2, or by 0 if it overruns its text.
    counts = np.minimum(segments["n"].to_numpy(), 2).astype(np.int8)
    in_bounds = local_indices < np.repeat(n_windows, lengths)
    weights = np.repeat(counts, lengths) * in_bounds

    suffixes = build_suffix_array(data)
    is_group_start = (build_permuted_lcp_array(data, suffixes) < window)[suffixes]
    group_ids = np.cumsum(is_group_start)
    is_unique = in_bounds.copy()
    is_unique[suffixes[(np.bincount(group_ids, weights[suffixes]) > 1)[group_ids]]] = (
        False
    )

    starts, ends = np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
    row = np.searchsorted(offsets, starts, "right") - 1
    shift = positions[row] - offsets[row]
    return pa.record_batch(
        _build_range_columns(segments, row, starts + shift, ends + shift)
    )


def _merge_ranges_by_document(ranges: DataFrame) -> DataFrame:
    """Collect disjoint ranges as sorted `starts` and `ends` per document, merging adjacent ones."""
    starts = F.collect_list("start")
    ends = F.collect_list("end")
    return (
        ranges.repartition(*DOCUMENT_KEY)
        .groupBy(DOCUMENT_KEY)
        .agg(
            F.sort_array(F.array_except(starts, ends)).alias("starts"),
            F.sort_array(F.array_except(ends, starts)).alias("ends"),
        )
    )


def _anchor_widths(window: int) -> list[int]:
    """Return increasing anchor widths up to `window`, where an anchor has one distinct segment."""
    return sorted({max(1, window * percent // 100) for percent in (16, 64, 92, 100)})


def _find_unique_windows(
    documents: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return the ranges of globally unique windows for each document that has any."""
    if window < 1:
        raise ValueError("min_bytes must be at least 1")
    texts = documents.select(
        *key_columns(), text_or_empty().cast("binary").alias("text")
    )
    width, *longer_widths = _anchor_widths(window)
    null_ranges = dict.fromkeys(("starts", "ends"), F.lit(None).cast("array<int>"))
    with ScratchDirectory(documents.sparkSession) as scratch:
        anchors = texts.mapInArrow(
            partial(_list_anchors, window=window, width=width), _ANCHORS_SCHEMA
        )
        position_aggs = (
            F.min(name).alias(name) for name in (*DOCUMENT_KEY, "start", "end")
        )
        unique_anchors = (
            anchors.groupBy("anchor")
            .agg(F.sum("n").alias("n"), *position_aggs)
            .filter("n = 1")
        )
        known_unique = scratch.table(_merge_ranges_by_document(unique_anchors))

        n_windows = F.length("text") - window + 1
        is_fully_unique = (F.get("starts", 0) == 0) & (F.get("ends", 0) == n_windows)
        candidates = (
            texts.join(known_unique, DOCUMENT_KEY, "left")
            .filter(~F.coalesce(is_fully_unique, n_windows < 1))
            .withColumns({"start": F.lit(0), "n": F.lit(1).cast("long")})
        )
        segments = scratch.table(_distinct_segments(candidates, window, width))
        segments_by_level = []
        for width in longer_widths:
            anchor_counts = segments.groupBy("anchor").count()
            skewed_anchors = scratch.table(
                anchor_counts.filter(F.col("count") > max(1, shard_bytes // window))
            )
            if skewed_anchors.isEmpty():
                break
            skewed_anchors = _hint_broadcast_if_small(skewed_anchors)
            segments_by_level.append(
                segments.join(skewed_anchors, "anchor", "left_anti")
            )
            skewed_segments = segments.join(
                skewed_anchors, "anchor", "left_semi"
            ).withColumns(null_ranges)
            segments = scratch.table(_distinct_segments(skewed_segments, window, width))

        sharded = _with_shard_keys(
            reduce(DataFrame.unionByName, segments_by_level, segments)
        )
        search_shard = partial(_find_unique_ranges_in_shard, window=window)
        shard_ranges = arrays.map_group_batches(
            sharded, "home", search_shard, _RANGES_SCHEMA, shard_bytes
        )
        known_ranges = known_unique.select(
            *DOCUMENT_KEY, F.inline(F.arrays_zip("starts", "ends"))
        )
        return materialize(_merge_ranges_by_document(shard_ranges.union(known_ranges)))


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _filter_non_empty_spans(spans: Column) -> Column:
    return F.filter(spans, lambda span: span["start"] < span["end"])


def _unique_spans(n_bytes: Column, window: int) -> Column:
    """Return the byte spans covered only by unique windows, from columns `starts` and `ends`."""

    def to_byte_span(start: Column, end: Column) -> Column:
        byte_start = F.when(start == 0, 0).otherwise(start + window - 1)
        return _span(
            byte_start, F.when(end == n_bytes - window + 1, n_bytes).otherwise(end)
        )

    default_spans = F.array(
        _span(F.lit(0), F.when(n_bytes < window, n_bytes).otherwise(0))
    )
    return _filter_non_empty_spans(
        F.coalesce(F.zip_with("starts", "ends", to_byte_span), default_spans)
    )


def _extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract each byte span as a string, which may begin or end inside a UTF-8 character."""

    def slice_span(data: Column, span: Column) -> Column:
        return F.substring(data, span["start"] + 1, span["end"] - span["start"]).cast(
            "string"
        )

    return bind_once(
        text.cast("binary"),
        lambda data: F.transform(spans, lambda s: slice_span(data, s)),
    )


def find_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find the bytes covered by duplicate substrings of at least `min_bytes` UTF-8 bytes.

    Duplicates may be in the same document and may overlap, but never span a document boundary. All
    occurrences are removed, so no tie-breaking is needed. Returns, for each input row, `doc_id`,
    `n_bytes`, `removed` (the maximal byte ranges, as `start` and exclusive `end`) and the
    `remaining` bytes.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Long texts are
    not truncated. Duplicate rows match each other. Null and duplicate ids pass through. Empty input
    returns no rows, and other columns are ignored regardless of their names.
    """
    unique_ranges = _find_unique_windows(documents, min_bytes, shard_bytes)
    n_bytes = F.octet_length("text")
    unique_spans = F.col("kept")
    gap_starts = F.array_prepend(unique_spans["end"], 0)
    gap_ends = F.array_append(unique_spans["start"], n_bytes)
    return (
        documents.select(*key_columns(), doc_id(), text_or_empty().alias("text"))
        .join(unique_ranges, DOCUMENT_KEY, "left")
        .withColumn("kept", _unique_spans(n_bytes, min_bytes))
        .select(
            "doc_id",
            n_bytes.cast("long").alias("n_bytes"),
            _filter_non_empty_spans(F.zip_with(gap_starts, gap_ends, _span)).alias(
                "removed"
            ),
            F.array_join(_extract_span_texts(F.col("text"), unique_spans), "")
            .cast("binary")
            .alias("remaining"),
        )
    )


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove the duplicate substrings reported by `find_repeats` from each document's `text`.

    Partially removed characters are dropped, as are documents left with only whitespace. Documents
    without repeats, including null and empty ones, are unchanged. All other columns pass through.
    """
    unique_ranges = _find_unique_windows(documents, min_bytes, shard_bytes)
    text = F.col("row.text")
    unique_spans = F.col("kept")
    n_bytes = F.coalesce(F.octet_length(text), F.lit(0))
    is_unchanged = (n_bytes == 0) | (unique_spans == F.array(_span(F.lit(0), n_bytes)))
    fragments = F.transform(
        _extract_span_texts(text, unique_spans),
        lambda s: F.btrim(F.make_valid_utf8(s), F.lit(_REPLACEMENT_CHAR)),
    )
    return (
        to_keyed_rows(documents)
        .join(unique_ranges, DOCUMENT_KEY, "left")
        .withColumn("kept", _unique_spans(n_bytes, min_bytes))
        .withColumn(
            "rest", F.when(is_unchanged, text).otherwise(F.array_join(fragments, ""))
        )
        .filter(is_unchanged | F.col("rest").rlike(r"\S"))
        .select(F.col("row").withField("text", F.col("rest")).alias("row"))
        .select("row.*")
    )
