import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from locuslake.llm.language_model import fit_weights, score_documents
from locuslake.llm.queries import language_model_scores
from tests.compare import assert_rows
from tests.llm.corpus import make_documents, edge_case_rows


def make_markov_text(seed: int) -> str:
    """Generate text from a noisy second-order Markov chain."""
    rng, states = random.Random(seed), [0, seed % 12]
    for _ in range(rng.randrange(20, 80)):
        states.append(
            rng.randrange(12) if rng.random() < 0.1 else sum(states[-2:]) % 12
        )
    return " ".join(f"{rng.choice('wW')}{state}" for state in states)


def extract_ngrams(text: str | None, order: int) -> list[tuple[tuple, bytes]]:
    tokens = [None] * (order - 1) + (text or "").encode().lower().split() + [b""]
    return [
        (tuple(tokens[n - order + 1 : n]), tokens[n])
        for n in range(order - 1, len(tokens))
    ]


def brute_force(rows, is_training, weights) -> list[tuple]:
    orders = range(1, len(weights) + 1)
    train_ngrams = [
        ngram
        for doc_id, text in rows
        if is_training(doc_id)
        for k in orders
        for ngram in extract_ngrams(text, k)
    ]
    ngram_counts = Counter(train_ngrams)
    context_counts = Counter(context for context, _ in train_ngrams)
    n_train_tokens = context_counts[()]
    vocab_size = sum(not context for context, _ in ngram_counts)
    expected = []
    for doc_id, text in rows:
        unigram_counts = [ngram_counts[ngram] for ngram in extract_ngrams(text, 1)]
        score = 0.0
        for ngrams_by_order in zip(*(extract_ngrams(text, k) for k in orders)):
            p = 1 / (vocab_size + 1)
            for order_weights, (context, token) in zip(weights, ngrams_by_order):
                if total := context_counts[context]:
                    weight = order_weights[total.bit_length() if context else 1]
                    p = weight * ngram_counts[context, token] / total + (1 - weight) * p
            score += math.log10(p)
        base_score = sum(
            math.log10((count + 1) / (n_train_tokens + vocab_size + 1))
            for count in unigram_counts
        )
        token_counts = (
            len(unigram_counts),
            sum(map(bool, unigram_counts)),
            n_train_tokens,
        )
        expected.append(
            (
                doc_id,
                not is_training(doc_id),
                *token_counts,
                base_score,
                score,
                10 ** (-score / token_counts[0]),
            )
        )
    return expected


def test_scores_match_brute_force_across_blocks_and_shards(spark):
    rows = [(n, make_markov_text(n)) for n in range(200)] + edge_case_rows()
    result = score_documents(
        make_documents(spark, rows),
        F.col("doc_id") % 4 != 0,
        block_bytes=3000,
        shard_tokens=2000,
    )
    weights = result.mixture.weights
    assert_rows(
        result.scores,
        brute_force(rows, lambda doc_id: bool(doc_id and doc_id % 4), weights),
    )


def test_learned_weights_favour_predictive_ngram_order(spark):
    corpus_df = make_documents(spark, [(n, make_markov_text(n)) for n in range(600)])
    result = score_documents(corpus_df, F.col("doc_id") % 5 != 0)
    assert result.mixture.weights[2][8] > 0.8
    base_score, score = (
        result.scores.filter("held_out")
        .agg(F.sum("base_score"), F.sum("score"))
        .first()
    )
    assert score > base_score / 2


def test_expectation_maximisation_finds_maximum_likelihood_weight():
    # Under the higher order, 30 tokens are four times as likely and 10 have zero probability,
    # so the log-likelihood 30 log(1 + 3w) + 10 log(1 - w) peaks at w = 2/3.
    weights = fit_weights(
        np.array([5, 5]), np.array([4.0, 0.0]), np.array([30e6, 10e6])
    )
    assert weights[[0, 5, 6]] == pytest.approx([0, 2 / 3, 0.5], abs=1e-5)


def test_empty_training_set(spark):
    assert score_documents(
        make_documents(spark, []), F.lit(True), order=2
    ).scores.isEmpty()
    result = score_documents(make_documents(spark, [(1, "a b")]), F.lit(False), order=1)
    assert_rows(result.scores, [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)])


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out_df = language_model_scores(spark, sample_dir).filter("held_out")
    base_score, score = held_out_df.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > base_score
