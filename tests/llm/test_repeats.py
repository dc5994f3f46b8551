import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from locuslake.llm.queries import repeated_passages
from locuslake.llm.repeats import find_repeats, remove_repeats
from locuslake.llm.suffix_array import build_permuted_lcp_array, build_suffix_array
from tests.compare import assert_rows, to_tuples
from tests.llm.corpus import make_documents, edge_case_rows, random_prose


def brute_force(rows, width: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(t[n : n + width] for t in texts for n in range(len(t) - width + 1))
    expected = []
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), bool)
        for start in range(len(text) - width + 1):
            if counts[text[start : start + width]] > 1:
                repeat_mask[start : start + width] = True
        boundaries = (
            np.flatnonzero(np.diff(repeat_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        spans = [{"start": start, "end": end} for start, end in boundaries]
        expected.append(
            (
                doc_id,
                len(text),
                spans,
                np.frombuffer(text, np.uint8)[~repeat_mask].tobytes(),
            )
        )
    return expected


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abaab", b"a" * 20]), max_size=60
    )
)
def test_suffix_and_lcp_arrays_match_naive_sort(fragments):
    text = b"".join(fragments)
    order = sorted(range(len(text)), key=lambda start: text[start:])
    data = np.frombuffer(text, np.uint8)
    assert (suffix_array := build_suffix_array(data)).tolist() == order
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *order], order)
    ]
    assert (
        build_permuted_lcp_array(data, suffix_array)[suffix_array].tolist()
        == expected_lcp
    )


@pytest.mark.parametrize(("width", "shard_bytes"), [(12, 100_000), (12, 60), (1, 1000)])
def test_dense_repeats_match_brute_force_even_with_skewed_anchors(
    spark, width, shard_bytes
):
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices("aab", k=rng.randrange(60)))) for n in range(80)]
    rows += [(100, "c" * 12), (101, "d" * 13), (102, "ef" * 700), (103, "g")]
    assert_rows(
        find_repeats(make_documents(spark, rows), width, shard_bytes),
        brute_force(rows, width),
    )


def test_shared_passages_and_edge_case_rows_match_brute_force(spark):
    passage = random_prose(0, 80)
    rows = [
        (n, random_prose(n, 40) + passage + random_prose(n + 100, 40))
        for n in range(1, 30)
    ] + edge_case_rows()
    digits = "".join(map(str, range(1000, 1100)))
    rows += [(50, f"<{digits[:199]}>"), (51, f"[{digits[:199]}]")]
    rows += [
        (52, f"<{digits[200:]}>"),
        (53, f"[{digits[200:]}]"),
        (54, random_prose(54, 50) * 2),
    ]
    assert_rows(
        find_repeats(make_documents(spark, rows), shard_bytes=2000),
        brute_force(rows, 200),
    )


def test_removal_keeps_valid_utf8_and_drops_emptied_documents(spark):
    # The accented letters share their first UTF-8 byte, so it becomes part of the repeated span.
    rows = [
        (1, "x-0123456789é!"),
        (2, "y+0123456789è?"),
        (3, " 0123456789"),
        (4, None),
        (5, ""),
    ]
    corpus_df = make_documents(spark, rows)
    deduped_df = remove_repeats(corpus_df, min_bytes=10)
    assert deduped_df.columns == corpus_df.columns
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(1, "x-!"), (2, "y+?"), (4, None), (5, "")],
    )


def test_empty_table(spark):
    assert find_repeats(make_documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_dir):
    rows = to_tuples(
        pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining in brute_force(rows, 200)
    ]
    assert_rows(repeated_passages(spark, small_dir), expected)
