import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from locuslake.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from locuslake.llm.packing_plan import plan_sequences
from locuslake.llm.queries import packed_sequences
from locuslake.llm.vocabulary import Encoder, load_tokenizer, read_tokenizer
from tests.compare import assert_rows, to_tuples
from tests.llm.corpus import make_documents, edge_case_rows, random_prose


def brute_force_chunks(
    rows, capacity: int, tokenizer_path: str | None = None
) -> list[tuple]:
    tokenizer = load_tokenizer(read_tokenizer(tokenizer_path))
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            pieces.append((doc_id, piece_index, start, len(piece), piece.tobytes()))
    return pieces


def sequence_lengths(packed_df, capacity: int) -> list[int]:
    """Return each sequence's length, asserting that it is contiguous and within capacity."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        to_tuples(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == end_offsets[sequence_id] <= capacity - length
        end_offsets[sequence_id] += length
    return list(end_offsets.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    definition = read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/{name}")
    rng = random.Random(0)
    fragments = [
        *"aSJ.,'7 \nÉİΣ\u030c\xa0中",
        ". ",
        ", ",
        "'re",
        "<|endoftext|>",
        "<|EndOfText|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)]
    token_ids, offsets = Encoder(definition).encode(pa.array(texts))
    expected = load_tokenizer(definition).encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.sampled_from([1, 2, 3, 7, 10**12])))
def test_plan_uses_each_piece_once_and_respects_capacity(histogram):
    packed_counts = Counter()
    for lengths, n_sequences in plan_sequences(histogram, 40):
        assert 0 < sum(lengths) <= 40 and n_sequences > 0
        for length in lengths:
            packed_counts[length] += n_sequences
    assert packed_counts == histogram


def test_exact_fit_outperforms_best_fit_decreasing():
    # Best-fit decreasing pairs 5 with 4, and then needs a third sequence.
    assert plan_sequences({5: 1, 4: 2, 3: 1, 2: 2}, 10) == [
        ((5, 3, 2), 1),
        ((4, 4, 2), 1),
    ]
    assert plan_sequences({50: 1, 20: 1, 17: 1, 13: 1}, 100) == [((50, 20, 17, 13), 1)]


def test_plan_stays_compact_with_low_padding_at_scale():
    rng = random.Random(0)
    histogram = {n: int(rng.uniform(1, 2) * 1e9 * 0.997**n) for n in range(1, 2049)}
    plan = plan_sequences(histogram, 2048)
    assert len(plan) < 10_000
    n_tokens = sum(length * count for length, count in histogram.items())
    assert sum(n_sequences for _, n_sequences in plan) * 2048 < 1.001 * n_tokens


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_token_ids_match_reference_tokenizer(spark, name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    rows = [(1, "It's<|endoftext|> 12  e\N{COMBINING ACUTE ACCENT}!\n"), (2, "a " * 63)]
    rows += edge_case_rows()
    assert_rows(
        split_into_pieces(make_documents(spark, rows), path, 64),
        brute_force_chunks(rows, 64, path),
    )


def test_packing_round_trip_preserves_all_pieces(spark):
    rows = [(n, random_prose(n, n % 40)) for n in range(200)] + edge_case_rows()
    pieces_df = split_into_pieces(make_documents(spark, rows), capacity=128)
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "1 AS offset", "2 AS rank", "3 AS row"), 128, 50
    )
    assert sequence_lengths(packed_df, 128)
    unpacked = []
    for _, token_bytes, doc_ids, lengths in to_tuples(assemble_sequences(packed_df)):
        end_offsets = np.cumsum(lengths) * 4
        unpacked += [
            (doc_id, token_bytes[end - 4 * n : end])
            for doc_id, n, end in zip(doc_ids, lengths, end_offsets)
        ]
    assert Counter(unpacked) == Counter(
        (doc_id, token_bytes)
        for doc_id, *_, token_bytes in brute_force_chunks(rows, 128)
    )


def test_empty_table_and_invalid_lengths(spark):
    assert pack_pieces(split_into_pieces(make_documents(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(spark.createDataFrame([(0,), (5,), (9,), (None,)], "length int"), 8)


def test_query_packing_is_near_optimal(spark, sample_dir):
    rows = to_tuples(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    packed_df = packed_sequences(spark, sample_dir)
    expected = [
        (*piece, zlib.crc32(token_bytes))
        for *piece, token_bytes in brute_force_chunks(rows, 2048)
    ]
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    lengths = sequence_lengths(packed_df, 2048)
    assert len(lengths) <= 1.005 * sum(lengths) / 2048
