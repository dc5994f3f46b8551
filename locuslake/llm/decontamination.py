"""Detect benchmark items in documents using greedy string tiling, even if their text is reordered.

Based on Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching" (1993).
A *tile* is a run of at least `min_match` tokens shared by a document and an item. Tiles don't
overlap on either side, and the longest are matched first. An item's *coverage* is the fraction of
its tokens covered by tiles.

A *seed* is the hash of an n-gram of `min_match` tokens. A single scan uses a fixed-size bitmap
filter to reduce each document to the spans whose seeds may be in the benchmark. Joining these
excerpts to items on seed produces candidate pairs, and only those are tiled. Neither table has to
be small.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locuslake.llm import arrays
from locuslake.llm.corpus import (
    DOCUMENT_KEY,
    doc_id,
    join_summary,
    key_columns,
    valid_text,
    exclude_documents,
)
from locuslake.workspace import ScratchDirectory, materialize

MIN_MATCH = 5
MIN_COVERAGE = 0.5
# 8 MB. Increase this for benchmarks with many millions of tokens, where more false positives
# would reach the join.
FILTER_BITS = 1 << 26

_PRIME = (1 << 61) - 1
_BASE = 1_000_003
_INITIAL_SEARCH_LENGTH = 20

_ITEMS_SCHEMA = "item_id long, tokens binary, n_tokens long, seeds array<long>"
_EXCERPTS_SCHEMA = "doc_key long, text_key int, doc_id long, places binary, tokens binary, seeds array<long>"
_TILE_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("item_start", "doc_start", "length")]
)
_TILINGS_SCHEMA = (
    "doc_key long, text_key int, item_id long, coverage double, "
    "tiles array<struct<item_start long, doc_start long, length long>>"
)


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


def _rolling_hashes(
    tokens: Sequence[int | None], width: int
) -> Iterator[tuple[int, int]]:
    """Yield the start position and Karp-Rabin hash of each window with no masked (None) token."""
    base_power = pow(_BASE, width, _PRIME)
    hash_value = run_length = 0
    for position, token in enumerate(tokens):
        if token is None:
            hash_value = run_length = 0
            continue
        run_length += 1
        outgoing_term = (
            tokens[position - width] * base_power if run_length > width else 0
        )
        hash_value = (hash_value * _BASE + token - outgoing_term) % _PRIME
        if run_length >= width:
            yield position - width + 1, hash_value


def _positions_by_hash(
    tokens: Sequence[int | None], width: int
) -> dict[int, list[int]]:
    positions = defaultdict(list)
    for start, hash_value in _rolling_hashes(tokens, width):
        positions[hash_value].append(start)
    return positions


def _longest_match_length(
    item: list, document: list, min_length: int, max_length: int
) -> int:
    """Return the length of the longest unmasked common run, capped at `max_length`.

    The result is below `min_length` if no run is long enough.
    """
    low, high = min_length - 1, max_length + 1
    width = min(_INITIAL_SEARCH_LENGTH, max_length)
    while high - low > 1:
        width = max(width, low + 1)
        item_hashes = {hash_value for _, hash_value in _rolling_hashes(item, width)}
        if any(
            hash_value in item_hashes
            for _, hash_value in _rolling_hashes(document, width)
        ):
            low = width
        else:
            high = width
        width = min(2 * low, (low + high) // 2)
    return low


def greedy_string_tiling(
    item: Sequence[int], document: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Return non-overlapping common runs of at least `min_match` tokens, longest first.

    None never matches. Ties are broken by earliest position in the item, then in the document.
    """
    item, document, tiles = list(item), list(document), []
    length = min(len(item), len(document))
    while (
        length := _longest_match_length(item, document, min_match, length)
    ) >= min_match:
        candidates = {
            hash_value: iter(starts)
            for hash_value, starts in _positions_by_hash(document, length).items()
        }
        for item_start, hash_value in list(_rolling_hashes(item, length)):
            if item[item_start] is None:
                continue
            for doc_start in candidates.get(hash_value, ()):
                if (
                    item[item_start : item_start + length]
                    == document[doc_start : doc_start + length]
                ):
                    tiles.append(Tile(item_start, doc_start, length))
                    item[item_start : item_start + length] = [None] * length
                    document[doc_start : doc_start + length] = [None] * length
                    break
        length -= 1
    return tiles


def _hash_tokens(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and row offsets, after lowercasing and stripping non-alphanumerics."""
    words = arrays.Words.split(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", ""
    )
    words = words.respelled(normalized)
    return words.hashes(), words.offsets


def _prepare_items(
    batches: Iterable[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.iter_text_blocks(batches):
        tokens, offsets = _hash_tokens(batch["text"])
        n_seeds = np.maximum(np.diff(offsets) - min_match + 1, 0)
        starts = np.repeat(offsets[:-1], n_seeds) + arrays.indices_within_segments(
            n_seeds
        )
        seeds = arrays.window_hashes(tokens, min_match)[starts].view(np.int64)
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "tokens": arrays.to_binary(tokens, offsets),
                "n_tokens": np.diff(offsets),
                "seeds": pa.ListArray.from_arrays(
                    arrays.lengths_to_offsets(n_seeds), seeds
                ),
            }
        )


def _build_seed_filter(items: DataFrame, n_bits: int) -> np.ndarray:
    """Build a bitmap with one bit set per seed. Collects at most `n_bits / 64` rows."""
    bits = items.select(F.explode("seeds").alias("seed")).select(
        F.pmod("seed", F.lit(n_bits)).alias("bit")
    )
    words = bits.groupBy(F.expr("bit div 64").alias("index")).agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("word")
    )
    words_table = words.toArrow()
    bitmap = np.zeros(n_bits // 64 + 1, np.int64)
    bitmap[words_table["index"].to_numpy()] = words_table["word"].to_numpy()
    return bitmap


def _extract_excerpts(
    batches: Iterable[pa.RecordBatch],
    seed_filter: Broadcast,
    n_bits: int,
    min_match: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each document's seeds that pass the filter, with their tokens and token positions."""
    for batch in arrays.iter_text_blocks(batches):
        tokens, offsets = _hash_tokens(batch["text"])
        seeds = arrays.window_hashes(tokens, min_match).view(np.int64)
        bits = seeds % n_bits
        hits = np.flatnonzero(seed_filter.value[bits >> 6] >> (bits & 63) & 1)
        hits = hits[
            hits + min_match <= offsets[np.searchsorted(offsets, hits, "right")]
        ]
        positions = np.unique(hits[:, None] + np.arange(min_match))
        excerpt_offsets = np.searchsorted(positions, offsets)
        doc_positions = positions - np.repeat(offsets[:-1], np.diff(excerpt_offsets))
        yield pa.record_batch(
            {name: batch[name] for name in (*DOCUMENT_KEY, "doc_id")}
            | {
                "places": arrays.to_binary(doc_positions, excerpt_offsets),
                "tokens": arrays.to_binary(tokens[positions], excerpt_offsets),
                "seeds": pa.ListArray.from_arrays(
                    np.searchsorted(hits, offsets), seeds[hits]
                ),
            }
        )


def _prune_common_seeds(
    items: DataFrame, min_match: int, min_coverage: float, scratch: ScratchDirectory
) -> DataFrame:
    """Drop each item's most frequent seeds, as long as they alone cannot reach `min_coverage`.

    A document that covers enough of an item still matches one of its remaining seeds. Pruning
    avoids a join explosion when a phrase, such as a prefix shared by every item, also appears in
    many documents.
    """
    seeds = items.select(
        "item", "n_tokens", F.posexplode("seeds").alias("start", "seed")
    )
    frequencies = scratch.table(
        seeds.groupBy("seed").agg(F.count("*").alias("frequency"))
    )
    seeds = join_summary(seeds, frequencies, "seed")
    # Rank each token by the most frequent seed that covers it. The threshold is the frequency
    # at which cumulative coverage reaches `min_coverage`.
    position = F.explode(F.sequence("start", F.col("start") + min_match - 1))
    frequency_window = Window.partitionBy("item").orderBy(F.desc("frequency"))
    thresholds = (
        seeds.withColumn("place", position)
        .groupBy("item", "n_tokens", "place")
        .agg(F.max("frequency").alias("frequency"))
        .withColumn("reach", F.row_number().over(frequency_window))
        .filter(F.col("reach") / F.col("n_tokens") >= min_coverage)
        .groupBy("item")
        .agg(F.max("frequency").alias("limit"))
    )
    selective_seeds = seeds.join(thresholds, "item").filter(
        F.col("frequency") <= F.col("limit")
    )
    return scratch.table(selective_seeds.select("seed", "item").distinct())


def _tile_excerpt(pair: dict, min_match: int) -> list[Tile]:
    positions = np.frombuffer(pair["places"], np.int64)
    gaps = np.flatnonzero(np.diff(positions) > 1) + 1
    document = np.insert(
        np.frombuffer(pair["tokens"], np.uint64).astype(object), gaps, None
    )
    positions = np.insert(positions, gaps, -1).tolist()
    item = np.frombuffer(pair["item_tokens"], np.uint64).tolist()
    tiles = greedy_string_tiling(item, document, min_match)
    return [tile._replace(doc_start=positions[tile.doc_start]) for tile in tiles]


def _tile_batches(
    batches: Iterable[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tilings = [_tile_excerpt(pair, min_match) for pair in batch.to_pylist()]
        n_covered = np.array([sum(tile.length for tile in tiles) for tiles in tilings])
        yield pa.record_batch(
            {name: batch[name] for name in (*DOCUMENT_KEY, "item_id")}
            | {
                "coverage": n_covered / batch["n_tokens"].to_numpy(),
                "tiles": pa.array(tilings, pa.list_(_TILE_TYPE)),
            }
        )


def _compute_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int,
    min_coverage: float,
    n_bits: int,
) -> DataFrame:
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    spark = documents.sparkSession
    with ScratchDirectory(spark) as scratch:
        items = scratch.table(
            benchmark.select(F.col("item_id").cast("long"), valid_text().alias("text"))
            .mapInArrow(partial(_prepare_items, min_match=min_match), _ITEMS_SCHEMA)
            .groupBy("tokens", "n_tokens", "seeds")
            .agg(F.min("item_id").alias("item_id"))
            .withColumn("item", F.xxhash64("tokens"))
        )
        seed_filter = spark.sparkContext.broadcast(_build_seed_filter(items, n_bits))
        extract_excerpts = partial(
            _extract_excerpts,
            seed_filter=seed_filter,
            n_bits=n_bits,
            min_match=min_match,
        )
        texts = documents.select(*key_columns(), doc_id(), valid_text().alias("text"))
        excerpts = scratch.table(texts.mapInArrow(extract_excerpts, _EXCERPTS_SCHEMA))
        seed_filter.destroy()

        doc_seeds = excerpts.select(
            *DOCUMENT_KEY, F.explode(F.array_distinct("seeds")).alias("seed")
        )
        seed_index = _prune_common_seeds(items, min_match, min_coverage, scratch)
        candidate_spans = (
            excerpts.filter(F.size("seeds") > 0)
            .select(*DOCUMENT_KEY, "places", "tokens")
            .distinct()
        )
        candidate_pairs = (
            join_summary(doc_seeds, seed_index, "seed")
            .select(*DOCUMENT_KEY, "item")
            .distinct()
            .join(
                items.drop("seeds").withColumnRenamed("tokens", "item_tokens"), "item"
            )
            .join(candidate_spans, DOCUMENT_KEY)
        )
        sort_key = F.struct(-F.col("coverage"), "item_id", "tiles")
        best_match = F.min_by(F.struct("item_id", "coverage", "tiles"), sort_key)
        contaminated_docs = scratch.table(
            candidate_pairs.mapInArrow(
                partial(_tile_batches, min_match=min_match), _TILINGS_SCHEMA
            )
            .filter(F.col("coverage") >= min_coverage)
            .groupBy(DOCUMENT_KEY)
            .agg(F.count("*").alias("n_items"), best_match.alias("best"))
        )
        return materialize(
            excerpts.join(contaminated_docs, DOCUMENT_KEY, "left").select(
                *DOCUMENT_KEY,
                "doc_id",
                F.col("n_items").isNotNull().alias("contaminated"),
                F.coalesce("n_items", F.lit(0)).alias("n_items"),
                "best.*",
            )
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Flag documents that contain at least `min_coverage` of a benchmark item (`item_id`, `text`).

    Tokens are words, compared ignoring case and punctuation. Returns one row per input row with
    `doc_id`, `contaminated` and `n_items`, the number of items that meet the threshold. It also
    includes the `item_id`, `coverage` and `tiles` (in token positions) of the item with the highest
    coverage, with ties broken by lowest id; these columns are null for a clean document.

    Null or empty text is clean, and long text is searched in full. Items with fewer than
    `min_match` tokens never match, since any overlap could be due to chance. Items with identical
    tokens are deduplicated. Null and duplicate ids pass through, and duplicate rows get the same
    result. Empty input returns no rows, and an empty benchmark marks every document as clean. Other
    columns are ignored.
    """
    return _compute_contamination(
        documents, benchmark, min_match, min_coverage, filter_bits
    ).drop(*DOCUMENT_KEY)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all columns."""
    results = _compute_contamination(
        documents, benchmark, min_match, min_coverage, filter_bits
    )
    return exclude_documents(documents, results.filter("contaminated"))
