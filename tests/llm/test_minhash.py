import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from locuslake.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from locuslake.llm.queries import near_duplicates
from locuslake.llm.star_components import star_components
from locuslake.workspace import ScratchDirectory
from tests.compare import assert_rows, to_tuples
from tests.llm.corpus import make_documents, edge_case_rows, random_prose, random_words


def brute_force(rows, threshold_percent: int) -> list[tuple]:
    shingle_sets = []
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            (
                doc_id,
                {
                    tuple(words[n : n + 5])
                    for n in range(max(len(words) - 4, bool(words)))
                },
            )
        )
    cluster_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [s for s in shingle_sets if s[0] is not None and s[1]], 2
    ):
        if 100 * len(left & right) >= threshold_percent * len(left | right):
            min_root, max_root = sorted((cluster_ids[left_id], cluster_ids[right_id]))
            cluster_ids = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in cluster_ids.items()
            }
    return [
        (doc_id, len(shingles), cluster_ids[doc_id], doc_id == cluster_ids[doc_id])
        for doc_id, shingles in shingle_sets
    ]


def make_near_duplicates(seed: int, n_copies: int, max_edits: int) -> list[str]:
    """Generate copies of a text with random word edits, so similarities span the threshold."""
    rng, texts = random.Random(seed), []
    for _ in range(n_copies):
        words = random_words(seed, 150)
        for position in rng.sample(range(0, 150, 10), rng.randint(0, max_edits)):
            words[position] = rng.choice(("changed", f"own{rng.random()}"))
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize(
    "block_shingles", [250_000, 4000], ids=["one tile", "many tiles"]
)
def test_clusters_match_brute_force(spark, block_shingles):
    words = random_words(3, 400)
    texts = make_near_duplicates(1, 90, 6) + make_near_duplicates(2, 20, 3)
    texts += [" ".join(words[start : start + 120]) for start in range(0, 280, 7)]
    texts += ["a b", "A\tB", "a b c", "É", "é"]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts)) + edge_case_rows()
    config = MinHashConfig(percent=85, block_shingles=block_shingles)
    assert_rows(
        cluster_near_duplicates(make_documents(spark, rows), config),
        brute_force(rows, 85),
    )


def test_dedup_uses_inclusive_threshold_and_keeps_one_row_per_cluster(spark):
    first = random_words(1, 104)
    second = random_words(2, 104)
    texts = map(" ".join, (first, first[:84], second, second[:83]))
    rows = [
        *enumerate(texts),
        (7, random_prose(7, 50)),
        (7, random_prose(7, 50)),
        (8, None),
        (None, "x"),
    ]
    corpus_df = make_documents(spark, rows)
    deduped_df = drop_near_duplicates(corpus_df)
    assert deduped_df.columns == corpus_df.columns
    assert_rows(deduped_df.select("doc_id"), [(0,), (2,), (3,), (7,), (8,), (None,)])


def test_star_components_contracts_long_shuffled_path(spark):
    path = random.Random(0).sample(range(10, 74), 64)
    edges = [*zip(path, path[1:]), (1, 2), (2, 1), (5, 5), (6, None)]
    with ScratchDirectory(spark) as scratch:
        components_df = star_components(
            spark.createDataFrame(edges, "a long, b long"), scratch
        )
        assert_rows(components_df, [(2, 1), *((node, 10) for node in range(11, 74))])


def test_empty_table(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_dir):
    rows = to_tuples(
        pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    assert_rows(near_duplicates(spark, small_dir), brute_force(rows, 85))
