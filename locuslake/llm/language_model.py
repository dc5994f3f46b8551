"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek-Mercer).

    p_k(w | h) = weight * count(h w) / count(h) + (1 - weight) * p_k-1(w | h without its first word)

p_0 is uniform over the vocabulary plus one unknown token. Each order has one weight per log2 bucket
of count(h). Weights are fitted by expectation-maximisation on the deleted split: training documents
that are excluded from the counts during fitting.

The model is as large as the corpus, so it stays distributed. Documents are stored as blocks of
dictionary-encoded tokens. For each order, n-gram counts are pre-aggregated per block and shuffled
to shards by 64-bit hash. Each shard sums the counts and returns the totals to the requesting
blocks. An n-gram is therefore sent once per block regardless of frequency, and nothing is pruned.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locuslake.llm import arrays
from locuslake.llm.corpus import doc_id, text_or_empty
from locuslake.workspace import ScratchDirectory, materialize

BLOCK_BYTES = 8 << 20
SHARD_TOKENS = 1 << 20

_RETAINED, _DELETED, _UNSEEN = range(3)
# Whitespace is never a token, so these boundary markers can't collide with real words.
_START, _END = (np.uint64(xxhash.xxh3_64_intdigest(marker)) for marker in (b" ", b"\n"))
_N_BUCKETS = 64
_STEPS_PER_OCTAVE = 32
_MIN_RATIO = 2.0**-64
_MAX_EM_STEPS = 1000
_EM_TOLERANCE = 1e-7

_BLOCKS_SCHEMA = "part int, doc_ids array<long>, lengths array<long>, vocabulary binary, codes binary"
_REQUESTS_SCHEMA = "shard long, block long, part int, ngrams binary, counts binary"
_RESPONSES_SCHEMA = (
    "block long, shard long, trained binary, retained binary, n_distinct long"
)
_COUNTS_SCHEMA = "block long, trained binary, retained binary, n_distinct long"
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class Mixture:
    """Corpus totals and interpolation weights. `weights[k - 1][b]` is for order k and bucket b."""

    n_documents: int
    n_tokens: int
    n_distinct: int
    weights: tuple[np.ndarray, ...] = ()


@dataclass(frozen=True)
class ScoringResult:
    scores: DataFrame
    mixture: Mixture


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers, since their high bytes are mostly zero."""
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def _decompress_ints(data: bytes, dtype: type) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    return (
        byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.copy().view(dtype).ravel()
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(len(batch)):
            yield batch.slice(index, 1).to_pylist()[0]


def _blocks_by_part(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch documents into blocks of about `size` bytes, each from a single corpus split."""
    buffers: dict[int, list[pa.RecordBatch]] = defaultdict(list)
    for batch in arrays.iter_text_blocks(batches, max(1, size // 4)):
        for split in pc.unique(batch["part"]).to_pylist():
            buffers[split].append(batch.filter(pc.equal(batch["part"], split)))
            if sum(chunk.nbytes for chunk in buffers[split]) >= size:
                yield pa.concat_batches(buffers.pop(split))
    yield from map(pa.concat_batches, buffers.values())


def _encode_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in _blocks_by_part(batches, block_bytes):
        words = arrays.Words.split(pc.ascii_lower(batch["text"]))
        codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
        yield pa.record_batch(
            {
                "part": batch["part"].slice(0, 1),
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "lengths": [np.diff(words.offsets) + 1],
                "vocabulary": [np.append(words.vocabulary_hashes(), _END).tobytes()],
                "codes": [_compress_ints(codes)],
            }
        )


def _lag_within_document(
    values: np.ndarray, block: dict, fill_value: int
) -> np.ndarray:
    """Lag per-token values by one, using `fill_value` at the start of each document."""
    shifted = np.roll(values, 1)
    shifted[arrays.lengths_to_offsets(block["lengths"])[:-1]] = fill_value
    return shifted


def _hash_ngrams(block: dict, order: int) -> np.ndarray:
    """Return the hash of the n-gram ending at each token in a block."""
    tokens = np.frombuffer(block["vocabulary"], np.uint64)[
        _decompress_ints(block["codes"], np.int32)
    ]
    ngrams = tokens
    for _ in range(order - 1):
        ngrams = arrays.mix_hashes(_lag_within_document(ngrams, block, _START)) + tokens
    return ngrams


def _request(
    batches: Iterable[pa.RecordBatch], order: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    for block in _rows(batches):
        ngrams, counts = np.unique(_hash_ngrams(block, order), return_counts=True)
        # Range-partition the hashes so responses sorted by shard match the order of `ngrams`.
        shards = ((ngrams >> np.uint64(32)) * np.uint64(n_shards)) >> np.uint64(32)
        starts = arrays.run_starts(shards)
        offsets = np.append(starts, len(ngrams))
        yield pa.record_batch(
            {
                "shard": shards[starts].astype(np.int64),
                "block": np.full(len(starts), block["block"]),
                "part": np.full(len(starts), block["part"], np.int32),
                "ngrams": arrays.to_binary(ngrams, offsets),
                "counts": arrays.to_binary(counts.astype(np.int32), offsets),
            }
        )


def _lookup_shard_counts(requests: pa.Table) -> pa.Table:
    """Return training counts for a shard's requests, plus retained counts for the deleted split."""
    ngrams, offsets = arrays.from_binary(requests["ngrams"], np.uint64)
    counts, _ = arrays.from_binary(requests["counts"], np.int32)
    block_ids = requests["block"].to_numpy()
    sizes = np.diff(offsets)
    request_splits = requests["part"].to_numpy().astype(np.int8)
    splits = np.repeat(request_splits, sizes)
    _, inverse = np.unique(ngrams, return_inverse=True)
    train_counts = np.bincount(inverse, counts * (splits != _UNSEEN)).astype(np.int64)
    retained_counts = np.bincount(inverse, counts * (splits == _RETAINED)).astype(
        np.int64
    )
    deleted_offsets = arrays.lengths_to_offsets(sizes * (request_splits == _DELETED))
    return pa.table(
        {
            "block": block_ids,
            "shard": requests["shard"],
            "trained": arrays.to_binary(train_counts[inverse], offsets),
            "retained": arrays.to_binary(
                retained_counts[inverse[splits == _DELETED]], deleted_offsets
            ),
            # Emit the shard's distinct training n-gram count on one row to avoid double counting.
            "n_distinct": (block_ids == block_ids.min())
            * np.int64(np.count_nonzero(train_counts)),
        }
    )


def _merge_shard_responses(replies: pa.Table) -> pa.Table:
    replies = replies.sort_by("shard")
    counts = {
        name: [_compress_ints(arrays.from_binary(replies[name], np.int64)[0])]
        for name in ("trained", "retained")
    }
    n_distinct = [pc.sum(replies["n_distinct"]).as_py()]
    return pa.table(
        {"block": replies["block"].slice(0, 1), **counts, "n_distinct": n_distinct}
    )


def _count_corpus_ngrams(blocks_df: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Count how often each block's distinct n-grams occur in the training documents."""
    requests_df = blocks_df.mapInArrow(
        partial(_request, order=order, n_shards=n_shards), _REQUESTS_SCHEMA
    )
    responses_df = requests_df.groupBy("shard").applyInArrow(
        _lookup_shard_counts, _RESPONSES_SCHEMA
    )
    return responses_df.groupBy("block").applyInArrow(
        _merge_shard_responses, _COUNTS_SCHEMA
    )


def _iter_ngram_estimates(
    block: dict, column_prefix: str, mixture: Mixture, max_order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield per-token n-gram counts, maximum-likelihood estimates and buckets for each order.

    Bucket 0 denotes an unseen context. Unigrams share the empty context, so they use one bucket.
    """
    context_counts = np.full(sum(block["lengths"]), mixture.n_tokens)
    buckets = np.minimum(context_counts, 1)
    for order in range(1, max_order + 1):
        _, inverse = np.unique(_hash_ngrams(block, order), return_inverse=True)
        counts = _decompress_ints(block[f"{column_prefix}_{order}"], np.int64)[inverse]
        yield counts, counts / np.maximum(context_counts, 1), buckets
        context_counts = _lag_within_document(counts, block, mixture.n_documents)
        _, buckets = np.frexp(context_counts)


def _build_ratio_histogram(
    batches: Iterable[pa.RecordBatch], mixture: Mixture
) -> Iterator[pa.RecordBatch]:
    """Count tokens in the deleted split by bucket and likelihood ratio.

    The ratio of the next order's estimate to the lower-order probability is sufficient to fit the
    next weight. Quantizing the log ratio bounds the number of bins regardless of corpus size.
    """
    for block in _rows(batches):
        estimates = _iter_ngram_estimates(
            block, "retained", mixture, len(mixture.weights) + 1
        )
        lower_order_prob = 1 / (mixture.n_distinct + 1)
        for weights, (_, estimate, buckets) in zip(mixture.weights, estimates):
            lower_order_prob = lower_order_prob + weights[buckets] * (
                estimate - lower_order_prob
            )
        _, estimate, buckets = next(estimates)
        steps = np.rint(
            _STEPS_PER_OCTAVE
            * np.log2(np.maximum(estimate / lower_order_prob, _MIN_RATIO))
        )
        bins, counts = np.unique(
            steps.astype(np.int64) * _N_BUCKETS + buckets, return_counts=True
        )
        yield pa.record_batch(
            {"bucket": bins % _N_BUCKETS, "step": bins // _N_BUCKETS, "n": counts}
        )


def fit_weights(
    buckets: np.ndarray, ratios: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit each bucket's higher-order interpolation weight by expectation-maximisation.

    A pseudocount of 0.5 per component keeps fitted weights strictly between 0 and 1, and gives 1/2
    for empty buckets. Bucket 0 (unseen context) is fixed at 0.
    """
    weights = np.full(_N_BUCKETS, 0.5)
    totals = np.bincount(buckets, counts, _N_BUCKETS)
    for _ in range(_MAX_EM_STEPS):
        weighted_ratios = weights[buckets] * ratios
        posteriors = weighted_ratios / (weighted_ratios + 1 - weights[buckets])
        previous_weights = weights
        weights = (np.bincount(buckets, counts * posteriors, _N_BUCKETS) + 0.5) / (
            totals + 1
        )
        if np.abs(weights - previous_weights).max() < _EM_TOLERANCE:
            break
    weights[0] = 0
    return weights


def _learn_weights(
    deleted_split_df: DataFrame, mixture: Mixture, order: int
) -> tuple[np.ndarray, ...]:
    """Fit interpolation weights from the lowest order up, holding lower-order weights fixed."""
    for _ in range(order):
        histogram_df = deleted_split_df.mapInArrow(
            partial(_build_ratio_histogram, mixture=mixture),
            "bucket long, step long, n long",
        )
        totals = sorted(histogram_df.groupBy("bucket", "step").sum("n").collect())
        buckets, steps, counts = np.array(totals, np.int64).reshape(-1, 3).T
        weights = fit_weights(buckets, np.exp2(steps / _STEPS_PER_OCTAVE), counts)
        mixture = replace(mixture, weights=(*mixture.weights, weights))
    return mixture.weights


def _score_blocks(
    batches: Iterable[pa.RecordBatch], mixture: Mixture
) -> Iterator[pa.RecordBatch]:
    for block in _rows(batches):
        lengths = np.array(block["lengths"])
        sum_by_document = partial(
            np.add.reduceat, indices=arrays.lengths_to_offsets(lengths)[:-1]
        )
        estimates = _iter_ngram_estimates(
            block, "trained", mixture, len(mixture.weights)
        )
        probability = 1 / (mixture.n_distinct + 1)
        unigram_counts = None
        for weights, (counts, estimate, buckets) in zip(mixture.weights, estimates):
            probability = probability + weights[buckets] * (estimate - probability)
            unigram_counts = counts if unigram_counts is None else unigram_counts
        baseline_prob = (unigram_counts + 1) / (
            mixture.n_tokens + mixture.n_distinct + 1
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "held_out": np.full(len(lengths), block["part"] == _UNSEEN),
                "n_tokens": lengths,
                "n_known": sum_by_document(np.minimum(unigram_counts, 1)),
                "train_tokens": np.full(len(lengths), mixture.n_tokens),
                "base_score": sum_by_document(np.log10(baseline_prob)),
                "score": sum_by_document(np.log10(probability)),
            }
        )


def _part_sizes(blocks_df: DataFrame) -> np.ndarray:
    """Return the document and token counts for each corpus split."""
    sizes = np.zeros((3, 2), np.int64)
    lengths_df = blocks_df.select("part", F.explode("lengths").alias("length"))
    for split, *size in (
        lengths_df.groupBy("part").agg(F.count("*"), F.sum("length")).collect()
    ):
        sizes[split] = size
    return sizes


def score_documents(
    documents: DataFrame,
    is_training: Column,
    order: int = 3,
    delete_one_in: int = 10,
    block_bytes: int = BLOCK_BYTES,
    shard_tokens: int = SHARD_TOKENS,
) -> ScoringResult:
    """Train a model on the documents where `is_training` is true, then score all documents.

    Text is tokenized on ASCII whitespace, with A-Z lowercased and an end token appended. Weights
    are fitted on about one in `delete_one_in` training documents; scoring then uses counts from
    the full training set. `scores` has one row per input row:

    - `doc_id`, and `held_out`, which is true for documents excluded from training
    - `n_tokens`, of which `n_known` occur in training, and `train_tokens`, the training token count
    - `score`, the log10 probability of the text, and its per-token `perplexity`
    - `base_score`, the log10 probability under a unigram baseline with add-one smoothing

    Null or empty text is scored as just the end token, and long text is not truncated. Rows where
    `is_training` is null are held out. Null and duplicate ids are preserved, and duplicate rows are
    counted each time. With no training documents, every token has probability 1. Empty input
    returns no rows, and extra columns are ignored regardless of name.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    in_deleted_split = F.pmod(F.xxhash64("doc_id", "text"), F.lit(delete_one_in)) == 0
    split = F.when(
        is_training, F.when(in_deleted_split, _DELETED).otherwise(_RETAINED)
    ).otherwise(_UNSEEN)
    texts_df = documents.select(
        doc_id(), text_or_empty().alias("text"), split.alias("part")
    )
    with ScratchDirectory(documents.sparkSession) as scratch:
        encoded_df = texts_df.mapInArrow(
            partial(_encode_blocks, block_bytes=block_bytes), _BLOCKS_SCHEMA
        )
        blocks_df = scratch.table(
            encoded_df.withColumn("block", F.monotonically_increasing_id())
        )
        sizes = _part_sizes(blocks_df)
        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        n_shards = max(parallelism, int(sizes[:, 1].sum()) // shard_tokens)
        count_dfs = [
            scratch.table(_count_corpus_ngrams(blocks_df, k + 1, n_shards))
            for k in range(order)
        ]
        n_distinct = count_dfs[0].agg(F.sum("n_distinct")).first()[0] or 0

        for k, count_df in enumerate(count_dfs, 1):
            renamed_df = count_df.drop("n_distinct").toDF(
                "block", f"trained_{k}", f"retained_{k}"
            )
            blocks_df = blocks_df.join(renamed_df.hint("merge"), "block")
        deleted_split_df = scratch.table(blocks_df.filter(F.col("part") == _DELETED))
        weights = _learn_weights(
            deleted_split_df, Mixture(*sizes[_RETAINED].tolist(), n_distinct), order
        )
        mixture = Mixture(
            *(sizes[_RETAINED] + sizes[_DELETED]).tolist(), n_distinct, weights
        )
        scores_df = materialize(
            blocks_df.mapInArrow(
                partial(_score_blocks, mixture=mixture), _SCORES_SCHEMA
            )
        )
    perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    return ScoringResult(scores_df.withColumn("perplexity", perplexity), mixture)
