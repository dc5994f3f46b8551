import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from locuslake.llm.queries import document_token_counts
from locuslake.llm.token_counts import count_tokens
from locuslake.llm.transducer import START, CountingTransducer
from locuslake.llm.vocabulary import load_tokenizer, read_tokenizer
from tests.compare import assert_rows, to_tuples
from tests.llm.corpus import make_documents, edge_case_rows

TEXT_FRAGMENTS = [
    *"'''strevlmd !1é中😀İΣß\n\xa0\x1c\x85½",
    "ing",
    "the",
    "a" * 9,
    "<|endoftext|>",
    "<|",
]
TEXT_FRAGMENTS += ["\N{COMBINING ACUTE ACCENT}", "\N{ANGSTROM SIGN}"]


@pytest.fixture(scope="module")
def plain_count():
    tokenizer = load_tokenizer(read_tokenizer())
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def forgetful_transducer():
    return CountingTransducer(read_tokenizer(), max_transitions=500)


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=20).map(
        "".join
    )
)
def test_transducer_counts_match_reference_tokenizer(
    forgetful_transducer, plain_count, text
):
    prepared = forgetful_transducer.prepare(text)
    assert forgetful_transducer.run(START, f"{prepared} ") == (START, plain_count(text))


@pytest.mark.parametrize(
    "context_chars", [64, 1], ids=["ample context", "too little context"]
)
def test_counts_are_independent_of_chunk_boundaries(spark, plain_count, context_chars):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(60)
    ]
    texts += ["a" * 201, "!" * 200 + "'s", "internationalization" * 9, "中文字符" * 40]
    rows = [*enumerate(texts), (0, texts[0]), (0, texts[1])]
    counts_df = count_tokens(
        make_documents(spark, rows), chunk_chars=7, context_chars=context_chars
    )
    assert_rows(
        counts_df,
        [(doc_id, len(text.encode()), plain_count(text)) for doc_id, text in rows],
    )


def test_edge_case_rows_and_empty_table(spark, plain_count):
    expected = [
        (doc_id, len((text or "").encode()), plain_count(text))
        for doc_id, text in edge_case_rows()
    ]
    assert_rows(count_tokens(make_documents(spark, edge_case_rows())), expected)
    assert count_tokens(make_documents(spark, [])).isEmpty()


def test_rejects_unsupported_tokenizer(spark):
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(make_documents(spark, []), str(path))


def test_query_counts_match_reference_tokenizer(spark, plain_count, sample_dir):
    rows = to_tuples(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (doc_id, len(text.encode()), n_tokens := plain_count(text), n_tokens > 2048)
        for doc_id, text in rows
    ]
    assert_rows(document_token_counts(spark, sample_dir), expected)
