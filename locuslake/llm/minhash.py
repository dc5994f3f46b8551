"""Near-duplicate clustering with MinHash LSH, verifying each link by exact Jaccard similarity.

Only cluster membership is needed, so most pairs in a bucket are never compared:

1. Documents with identical shingle sets are collapsed to a single representative.
2. Each bucket member is compared with a pivot, the most central member. This resolves most cases.
3. If a bucket still spans several components, members outside the largest one are compared with
   all members, in tiles of bounded size. A tile emits only the links that merge components.

Bucket sizes are not capped. A true link is missed only if no band matches or signature agreement
falls more than five standard deviations below that expected at the threshold. With the defaults,
the false negative rate is about one in a million at a similarity of 0.85.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.llm import arrays
from locuslake.llm.corpus import doc_id, join_summary, text_or_empty
from locuslake.llm.star_components import star_components
from locuslake.workspace import ScratchDirectory, _hint_broadcast_if_small, materialize

_SHINGLE_BATCH_SIZE = 512
# Fixed overhead added to each document's shingle count, to limit the short documents per block.
_DOCUMENT_WEIGHT = 500
_ANY_BAND = -1

_SIGNATURES_SCHEMA = (
    "doc_id long, n_shingles long, fingerprint binary, signature binary"
)
_LINKS_SCHEMA = "doc_id long, other_id long"


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for linking documents whose word-shingle Jaccard similarity is at least `percent`%.

    A signature has `bands * rows_per_band` MinHash values. `block_shingles` bounds per-task memory
    and doesn't affect the result.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 5
    block_shingles: int = 250_000

    @property
    def n_hashes(self) -> int:
        return self.bands * self.rows_per_band

    @property
    def min_agreement(self) -> float:
        """Minimum number of matching MinHash values for a pair to undergo exact verification."""
        threshold = self.percent / 100
        return self.n_hashes * threshold - 5 * math.sqrt(
            self.n_hashes * threshold * (1 - threshold)
        )


def _shingle_hashes(texts: pa.StringArray, size: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles."""
    words = arrays.Words.split(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    window_hashes = arrays.window_hashes(word_hashes, size)
    for start, end in pairwise(words.offsets.tolist()):
        if end - start < size:
            yield arrays.window_hashes(word_hashes[start:end], end - start)
        else:
            hashes = np.sort(window_hashes[start : end - size + 1])
            yield hashes[arrays.run_starts(hashes)]


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], settings: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Compute signatures with multiply-add-shift universal hashing, keeping 16 bits per value."""
    coefficients = [
        xxhash.xxh3_64_intdigest(b"", seed) for seed in range(2 * settings.n_hashes)
    ]
    multipliers, addends = np.array(coefficients, np.uint64).reshape(2, -1, 1)
    for rows in arrays.iter_text_blocks(batches):
        min_hashes = np.full(
            (len(rows), settings.n_hashes), np.iinfo(np.uint64).max, np.uint64
        )
        shingle_sets = list(_shingle_hashes(rows["text"], settings.shingle_words))
        for doc_min_hashes, hashes in zip(min_hashes, shingle_sets):
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
                values = multipliers * (
                    hashes[start : start + _SHINGLE_BATCH_SIZE] >> np.uint64(32)
                )
                values += addends
                np.minimum(doc_min_hashes, values.min(axis=1), out=doc_min_hashes)
        signatures = (min_hashes >> np.uint64(32)).astype(np.uint16).ravel()
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "n_shingles": [len(hashes) for hashes in shingle_sets],
                "fingerprint": [
                    xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets
                ],
                "signature": arrays.to_binary(
                    signatures, np.arange(len(rows) + 1) * settings.n_hashes
                ),
            }
        )


def _shingles(text: bytes, size: int) -> set[bytes]:
    words = text.lower().split()
    return set(
        map(
            b" ".join, zip(*(words[offset:] for offset in range(min(size, len(words)))))
        )
    )


def _find_links_in_tile(
    tile: dict[str, np.ndarray], signatures: np.ndarray, settings: MinHashConfig
) -> set[tuple[int, int]]:
    """Compare a tile's left rows with its right rows, skipping pairs in the same component.

    Returns a link from each merged component to the smallest component id it is now connected to.
    """
    get_shingles = cache(
        lambda row: _shingles(tile["text"][row], settings.shingle_words)
    )
    components = tile["component"].copy()
    unvisited = tile["is_right"].copy()
    n_earlier_bands = max(0, tile["band"][0])
    for left in np.flatnonzero(tile["is_left"]).tolist():
        unvisited[left] = False
        candidates = np.flatnonzero(unvisited & (components != components[left]))
        matches = signatures[candidates] == signatures[left]
        is_similar = matches.sum(axis=(1, 2)) >= settings.min_agreement
        # A pair that collides in several bands is verified only in the first one.
        is_first_band = ~matches[is_similar, :n_earlier_bands].all(axis=2).any(axis=1)
        for right in candidates[is_similar][is_first_band].tolist():
            if components[left] == components[right]:
                continue
            intersection = len(get_shingles(left) & get_shingles(right))
            union = len(get_shingles(left)) + len(get_shingles(right)) - intersection
            if intersection and 100 * intersection >= settings.percent * union:
                min_id, max_id = sorted(components[[left, right]])
                components[components == max_id] = min_id
    is_merged = components != tile["component"]
    return set(zip(tile["component"][is_merged], components[is_merged]))


def _verify_candidates(rows: pa.RecordBatch, settings: MinHashConfig) -> pa.RecordBatch:
    column_names = ("component", "band", "is_left", "is_right", "text")
    columns = {name: rows[name].to_numpy(zero_copy_only=False) for name in column_names}
    signatures, _ = arrays.from_binary(rows["signature"], np.uint16)
    signatures = signatures.reshape(len(rows), settings.bands, settings.rows_per_band)
    links = []
    for start, end in pairwise(
        [*arrays.run_starts(rows["tile"].to_numpy()), len(rows)]
    ):
        tile = {name: column[start:end] for name, column in columns.items()}
        links += _find_links_in_tile(tile, signatures[start:end], settings)
    left, right = np.array(links, np.int64).reshape(-1, 2).T
    return pa.record_batch({"doc_id": left, "other_id": right})


def _find_verified_links(
    tiles: DataFrame, candidates: DataFrame, settings: MinHashConfig
) -> DataFrame:
    content = candidates.select("doc_id", "signature", F.col("text").cast("binary"))
    verify = partial(_verify_candidates, settings=settings)
    return arrays.map_group_batches(
        tiles.join(content, "doc_id"), "tile", verify, _LINKS_SCHEMA
    )


def _find_shared_buckets(
    signatures: DataFrame, settings: MinHashConfig, scratch: ScratchDirectory
) -> DataFrame:
    """Return one row per member of each multi-member LSH bucket, with member and bucket weights."""
    band_bytes = 2 * settings.rows_per_band
    band_values = F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    members = signatures.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(settings.bands - 1)))
    ).select(
        F.xxhash64("band", band_values).alias("bucket"),
        "band",
        "doc_id",
        (F.col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"),
    )
    sizes = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum("weight").alias("size")
    )
    return scratch.table(
        join_summary(members, scratch.table(sizes.filter("n > 1")), "bucket")
    )


def _build_pivot_tiles(
    members: DataFrame, settings: MinHashConfig, scratch: ScratchDirectory
) -> DataFrame:
    """Build tiles that pair each bucket's pivot (highest `mates`) with its other members."""
    top_member = F.max(F.struct("mates", F.bitwise_not("doc_id").alias("inverted_id")))
    pivots = members.groupBy("bucket").agg(
        F.bitwise_not(top_member["inverted_id"]).alias("pivot"),
        F.ceil(top_member["mates"] / settings.block_shingles).alias("n_blocks"),
    )
    is_pivot = F.col("doc_id") == F.col("pivot")
    return (
        join_summary(members, scratch.table(pivots), "bucket")
        .filter(~is_pivot)
        .withColumn(
            "tile", F.xxhash64("pivot", F.pmod(F.xxhash64("doc_id"), "n_blocks"))
        )
        .select("tile", "pivot", F.explode(F.array("pivot", "doc_id")).alias("doc_id"))
        .distinct()
        .select(
            "tile",
            "doc_id",
            F.col("doc_id").alias("component"),
            F.lit(_ANY_BAND).alias("band"),
            is_pivot.alias("is_left"),
            (~is_pivot).alias("is_right"),
        )
    )


def _explode_shingles(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for rows in arrays.iter_text_blocks(batches):
        shingle_sets = list(_shingle_hashes(rows["text"], size))
        doc_ids = np.repeat(
            rows["doc_id"].to_numpy(), [len(hashes) for hashes in shingle_sets]
        )
        yield pa.record_batch(
            {"doc_id": doc_ids, "shingle": np.concatenate(shingle_sets).view(np.int64)}
        )


def _find_isolated_candidates(
    candidates: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return candidates with too many unshared shingles to match any other candidate."""
    explode_shingles = partial(_explode_shingles, size=settings.shingle_words)
    unshared_counts = (
        candidates.select("doc_id", "text")
        .mapInArrow(explode_shingles, "doc_id long, shingle long")
        .groupBy("shingle")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
        .filter("n = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_own"))
    )
    sizes = candidates.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n"), F.count("*").alias("n_texts")
    )
    is_isolated = 100 * (F.col("n") - F.col("n_own")) < settings.percent * F.col("n")
    return (
        unshared_counts.join(sizes.filter("n_texts = 1"), "doc_id")
        .filter(is_isolated)
        .select("doc_id")
    )


def _find_unresolved_buckets(members: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Return each multi-component bucket's largest component and block counts outside and in it."""
    largest_weight = F.max("weight")
    return (
        members.groupBy("bucket", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max_by("component", "weight").alias("largest"),
            F.ceil((F.sum("weight") - largest_weight) / settings.block_shingles).alias(
                "n_outer"
            ),
            F.ceil(largest_weight / settings.block_shingles).alias("n_inner"),
        )
        .filter("n_outer > 0")
    )


def _build_remaining_tiles(
    members: DataFrame,
    candidates: DataFrame,
    settings: MinHashConfig,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Build tiles covering all pairs in each bucket, except those within its largest component."""
    buckets = scratch.table(_find_unresolved_buckets(members, settings))
    # Many variants of one template would need a quadratic number of tiles, so first prune members
    # of oversized buckets that provably match no other member.
    oversized = buckets.filter("n_outer > 1").select("bucket")
    if not oversized.isEmpty():
        in_oversized = join_summary(members, oversized, "bucket", "left_semi")
        isolated = _find_isolated_candidates(
            candidates.join(in_oversized, "doc_id", "left_semi"), settings
        )
        other_members = join_summary(members, oversized, "bucket", "left_anti")
        members = scratch.table(
            other_members.unionByName(
                in_oversized.join(isolated, "doc_id", "left_anti")
            )
        )
        buckets = scratch.table(_find_unresolved_buckets(members, settings))

    n_outer, n_inner, block, partner = map(
        F.col, ("n_outer", "n_inner", "block", "partner")
    )
    is_inner = F.col("component") == F.col("largest")
    doc_hash = F.xxhash64("doc_id")
    fits_one_tile = n_outer + n_inner == 2
    n_partners = F.when(is_inner | fits_one_tile, n_outer).otherwise(n_outer + n_inner)
    assigned_block = (
        F.when(fits_one_tile, 0)
        .when(is_inner, n_outer + F.pmod(doc_hash, n_inner))
        .otherwise(F.pmod(doc_hash, n_outer))
    )
    return (
        join_summary(members, buckets, "bucket")
        .withColumn("block", assigned_block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .select(
            F.xxhash64(
                "bucket", F.least(block, partner), F.greatest(block, partner)
            ).alias("tile"),
            "doc_id",
            "component",
            "band",
            ((block <= partner) & ~is_inner).alias("is_left"),
            (block >= partner).alias("is_right"),
        )
    )


def _with_component(
    rows: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    joined = join_summary(
        rows, components.withColumnRenamed("node", node_col), node_col, "left"
    )
    return joined.withColumn(output_col, F.coalesce("parent", node_col)).drop("parent")


def cluster_near_duplicates(
    documents: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each input row.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. A text with
    fewer words than the shingle size forms one shingle. `component_id` is the smallest id in the
    connected component, and the document with that id is kept.

    Texts that are null or have no words are never linked. Neither are rows with a null id, which
    are kept with a null `component_id`. Rows that share an id, including duplicate rows, count as
    one document that can match through any of its texts. Empty input returns no rows, and other
    columns are ignored regardless of name.
    """
    texts = documents.select(doc_id(), text_or_empty().alias("text"))
    with ScratchDirectory(documents.sparkSession) as scratch:
        signatures = scratch.table(
            texts.mapInArrow(
                partial(_compute_signatures, settings=settings), _SIGNATURES_SCHEMA
            )
        )
        linkable = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        representatives = scratch.table(
            linkable.groupBy("fingerprint")
            .agg(F.min("doc_id").alias("original"), F.count("*").alias("n_copies"))
            .filter("n_copies > 1")
        )
        linkable = join_summary(linkable, representatives, "fingerprint", "left")
        is_duplicate = F.coalesce(F.col("doc_id") != F.col("original"), F.lit(False))

        members = _find_shared_buckets(
            linkable.filter(~is_duplicate), settings, scratch
        )
        centrality = scratch.table(
            members.groupBy("doc_id").agg(F.sum("size").alias("mates"))
        )
        centrality = _hint_broadcast_if_small(centrality)
        candidates = scratch.table(
            texts.join(centrality, "doc_id", "left_semi")
            .distinct()
            .join(signatures.drop("fingerprint").distinct(), "doc_id")
        )
        tiles = _build_pivot_tiles(
            members.join(centrality, "doc_id"), settings, scratch
        )
        components = star_components(
            _find_verified_links(tiles, candidates, settings), scratch
        )

        members = _with_component(members, components, "doc_id", "component")
        tiles = _build_remaining_tiles(members, candidates, settings, scratch)
        duplicate_links = linkable.filter(is_duplicate).select("doc_id", "original")
        links = (
            _find_verified_links(tiles, candidates, settings)
            .union(components)
            .union(duplicate_links)
        )
        clusters = _with_component(
            signatures, star_components(links, scratch), "doc_id", "component_id"
        )
        is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
        return materialize(
            clusters.select("doc_id", "n_shingles", "component_id", is_kept)
        )


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one document per near-duplicate cluster, preserving all columns.

    Rows that share a retained id are deduplicated by text, leaving one row per distinct text. Rows
    with a null id are always kept. Empty input returns no rows.
    """
    clusters = cluster_near_duplicates(documents, settings)
    rows = documents.select(doc_id(), F.struct("*").alias("row"))
    status_by_id = clusters.groupBy("doc_id").agg(
        F.min("kept").alias("kept"), F.count("*").alias("n")
    )
    duplicate_ids = materialize(
        status_by_id.filter("doc_id IS NOT NULL AND (NOT kept OR n > 1)")
    )
    deduplicated = join_summary(rows, duplicate_ids, "doc_id", "left_anti")
    repeated_ids = duplicate_ids.filter("kept")
    if not repeated_ids.isEmpty():
        grouped = join_summary(rows, repeated_ids, "doc_id", "left_semi").groupBy(
            "doc_id", "row.text"
        )
        deduplicated = deduplicated.union(
            grouped.agg(F.min_by("row", F.to_json("row"))).drop("text")
        )
    return deduplicated.select("row.*")
