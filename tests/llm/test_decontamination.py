import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from locuslake.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    greedy_string_tiling,
)
from tests.compare import assert_rows
from tests.llm.corpus import make_documents, edge_case_rows, random_prose, random_words


def brute_force_tiles(item: list, document: list, min_match: int) -> list[tuple]:
    """Compute tiles by repeatedly scanning all offset pairs and marking the first longest match."""
    item = [*item, None]
    document = [*document, None]
    tiles = []
    while True:
        longest_match = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(document)):
                n = 0
                while item[i + n] is not None and item[i + n] == document[j + n]:
                    n += 1
                longest_match = (i, j, n) if n > longest_match[2] else longest_match
        i, j, n = longest_match
        if n < min_match:
            return tiles
        item[i : i + n] = document[j : j + n] = [None] * n
        tiles.append(longest_match)


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


TOKENS = st.lists(st.integers(0, 2), max_size=50)


@settings(max_examples=300, deadline=None)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_karp_rabin_tiling_matches_brute_force(item, document, min_match):
    assert greedy_string_tiling(item, document, min_match) == brute_force_tiles(
        item, document, min_match
    )


def test_detects_reordered_and_reformatted_items(spark):
    item = random_words(1, 40)
    reordered = [*item[30:], "and", *item[:12], *random_words(2, 300), *item[12:30]]
    rows = [
        (1, " ".join(reordered)),
        (2, f"{random_prose(3, 30_000)} {', '.join(item).upper()}!"),
        (3, " ".join(item[:20])),
        (4, " ".join(item[:19] * 3)),
        (5, " ".join(reversed(item))),
        (None, " ".join(item)),
    ]
    items = [
        (8, " ".join(item)),
        (7, " ".join(item)),
        (9, None),
        (10, "the of"),
        (None, ""),
    ]
    corpus = make_documents(spark, [*rows, rows[2], *edge_case_rows()])
    result = find_contamination(corpus, make_benchmark(spark, items))
    assert result.count() == corpus.count()
    assert_rows(
        result.filter("contaminated").select(
            "doc_id", "n_items", "item_id", "coverage"
        ),
        [
            (1, 1, 7, 1.0),
            (2, 1, 7, 1.0),
            (3, 1, 7, 0.5),
            (3, 1, 7, 0.5),
            (None, 1, 7, 1.0),
        ],
    )
    assert result.filter("doc_id = 1").first().tiles == [
        (12, 323, 18),
        (0, 11, 12),
        (30, 0, 10),
    ]
    clean_df = drop_contaminated(corpus, make_benchmark(spark, items))
    assert clean_df.columns == corpus.columns
    assert_rows(
        clean_df.select("doc_id", "text"), [rows[3], rows[4], *edge_case_rows()]
    )


@pytest.mark.parametrize(
    "filter_bits", [1 << 20, 7], ids=["sparse filter", "full filter"]
)
def test_seed_pruning_has_no_false_negatives(spark, filter_bits):
    rng = random.Random(0)
    items = [
        [*"aabb", *rng.choices("abcde", k=rng.randrange(4, 12))] for _ in range(25)
    ]
    texts = [[*"aabb", *rng.choices("abcde", k=rng.randrange(25))] for _ in range(80)]

    def count_covered_items(text: list[str]) -> int:
        coverages = (
            sum(n for *_, n in brute_force_tiles(item, text, 3)) / len(item)
            for item in items
        )
        return sum(coverage >= 0.7 for coverage in coverages)

    corpus = make_documents(spark, list(enumerate(map(" ".join, texts))))
    benchmark = make_benchmark(spark, list(enumerate(map(" ".join, items))))
    result = find_contamination(corpus, benchmark, 3, 0.7, filter_bits)
    assert_rows(
        result.select("doc_id", "n_items"), enumerate(map(count_covered_items, texts))
    )


def test_handles_empty_tables(spark):
    assert find_contamination(
        make_documents(spark, []), make_benchmark(spark, [(1, random_prose(1, 20))])
    ).isEmpty()
    result = find_contamination(
        make_documents(spark, [(1, random_prose(1, 20))]), make_benchmark(spark, [])
    )
    assert_rows(result, [(1, False, 0, None, None, None)])
