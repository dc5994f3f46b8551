"""Exact token counts from a counting transducer, without materializing the tokens.

Each text is split into chunks at fixed offsets, even inside words. Each chunk is independently
summarized as a *state map* from every possible entry state to the exit state and the number of
tokens emitted. Map composition is associative, so the chunks of a long text are distributed across
the cluster and their maps are combined with a Hillis-Steele prefix scan.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locuslake.llm import arrays
from locuslake.llm.corpus import (
    DOCUMENT_KEY,
    doc_id,
    key_columns,
    text_or_empty,
    valid_text,
)
from locuslake.llm.shipping import distribute_package
from locuslake.llm.transducer import (
    START,
    CountingTransducer,
    validate_compilable,
    shared_transducer,
)
from locuslake.llm.vocabulary import read_tokenizer
from locuslake.workspace import ScratchDirectory, materialize

CHUNK_CHARS = 1 << 15
CONTEXT_CHARS = 256

_DOCUMENT_COLUMNS = [*DOCUMENT_KEY, "doc_id", "n_bytes"]
_CHUNK_METADATA_SCHEMA = (
    "doc_key long, text_key int, doc_id long, n_bytes long, chunk int"
)
_CHUNK_SCHEMA = f"{_CHUNK_METADATA_SCHEMA}, context string, text string"
_STATE_MAP_SCHEMA = (
    f"{_CHUNK_METADATA_SCHEMA}, moves map<string, struct<state string, n_tokens long>>"
)
_STATE_MAP_TYPE = pa.map_(
    pa.string(), pa.struct([("state", pa.string()), ("n_tokens", pa.int64())])
)


def _split_into_chunks(
    batches: Iterable[pa.RecordBatch],
    definition: str,
    chunk_chars: int,
    context_chars: int,
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with their preceding context, after padding each text with a space per side."""
    for batch in arrays.iter_text_blocks(batches):
        prepare = shared_transducer(definition).prepare
        chunks = []
        for row_index, text in enumerate(batch["text"].to_pylist()):
            text = f" {prepare(text)} "
            for chunk_index, start in enumerate(range(1, len(text), chunk_chars)):
                context = text[max(0, start - context_chars) : start]
                chunks.append(
                    (row_index, chunk_index, context, text[start : start + chunk_chars])
                )
        row_indices, chunk_indices, contexts, texts = map(list, zip(*chunks))
        yield pa.record_batch(
            {name: batch[name].take(row_indices) for name in _DOCUMENT_COLUMNS}
            | {
                "chunk": pa.array(chunk_indices, pa.int32()),
                "context": contexts,
                "text": texts,
            }
        )


def _count_tokens_by_word(
    transducer: CountingTransducer, texts: list[str]
) -> list[int]:
    """Count tokens per text. Whitespace resets the transducer, so each distinct word runs once."""
    words = arrays.Words.split(pa.array(texts, pa.string()))
    distinct_words = words.vocabulary.to_numpy(zero_copy_only=False)
    counts = np.array(
        [transducer.run(START, f"{word} ")[1] for word in distinct_words], np.int64
    )
    return np.diff(
        arrays.lengths_to_offsets(counts[words.codes])[words.offsets]
    ).tolist()


def _build_state_maps(
    batches: Iterable[pa.RecordBatch], definition: str
) -> Iterator[pa.RecordBatch]:
    """Build each chunk's state map. Only text up to the first space depends on the entry state."""
    for batch in arrays.iter_text_blocks(batches):
        transducer, texts = shared_transducer(definition), batch["text"].to_pylist()
        body_bounds = [(text.find(" ") + 1, text.rfind(" ") + 1) for text in texts]
        body_counts = _count_tokens_by_word(
            transducer, [t[a:b] for t, (a, b) in zip(texts, body_bounds)]
        )
        state_maps = []
        for context, text, bounds, body_count in zip(
            batch["context"].to_pylist(), texts, body_bounds, body_counts
        ):
            _, space, word = context.rpartition(" ")
            entry_states = (
                [transducer.run(START, word)[0]]
                if space
                else transducer.states_after(word)
            )
            transitions = []
            for entry_state in sorted(entry_states):
                state, head_count = transducer.run(entry_state, text[: bounds[0]])
                state, tail_count = transducer.run(state, text[bounds[1] :])
                transitions.append(
                    (entry_state, (state, head_count + body_count + tail_count))
                )
            state_maps.append(transitions)
        yield batch.select([*_DOCUMENT_COLUMNS, "chunk"]).append_column(
            "moves", pa.array(state_maps, _STATE_MAP_TYPE)
        )


def _compose_state_maps(first: Column, second: Column) -> Column:
    """Compose the state maps of two consecutive spans. States missing from `second` yield nulls."""

    def compose_transition(_: Column, transition: Column) -> Column:
        next_transition = F.try_element_at(second, transition["state"])
        n_tokens = transition["n_tokens"] + next_transition["n_tokens"]
        return F.struct(
            next_transition["state"].alias("state"), n_tokens.alias("n_tokens")
        )

    return F.coalesce(F.transform_values(first, compose_transition), second)


def _prefix_scan(state_maps: DataFrame, n_chunks: int) -> DataFrame:
    """Replace each chunk's state map with the cumulative map, doubling the lag at each step."""
    chunk_window = Window.partitionBy(*_DOCUMENT_COLUMNS).orderBy("chunk")
    for step in range((n_chunks - 1).bit_length()):
        state_maps = state_maps.withColumn(
            "before", F.lag("moves", 1 << step).over(chunk_window)
        )
        state_maps = state_maps.withColumn(
            "moves", _compose_state_maps(F.col("before"), F.col("moves"))
        )
    return state_maps.drop("before")


def _tokens_from_start(state_map: Column) -> Column:
    return F.try_element_at(state_map, F.lit(START))["n_tokens"].alias("n_tokens")


def _count_long_text_tokens(
    texts: DataFrame, definition: str, chunk_chars: int, context_chars: int
) -> DataFrame:
    split = partial(
        _split_into_chunks,
        definition=definition,
        chunk_chars=chunk_chars,
        context_chars=context_chars,
    )
    with ScratchDirectory(texts.sparkSession) as scratch:
        state_maps = scratch.table(
            texts.mapInArrow(split, _CHUNK_SCHEMA)
            .hint("rebalance")
            .mapInArrow(
                partial(_build_state_maps, definition=definition), _STATE_MAP_SCHEMA
            )
            .groupBy(*_DOCUMENT_COLUMNS, "chunk")
            .agg(
                F.first("moves").alias("moves"),
                F.count("*").cast("int").alias("n_rows"),
            )
        )
        n_chunks = (state_maps.agg(F.max("chunk")).first()[0] or 0) + 1
        counts = materialize(
            _prefix_scan(state_maps, n_chunks)
            .groupBy(*_DOCUMENT_COLUMNS, "n_rows")
            .agg(_tokens_from_start(F.max_by("moves", "chunk")))
        )
    if not counts.filter("n_tokens IS NULL").isEmpty():
        # A chunk's entry state depends on text before its context, so retry with more context.
        return _count_long_text_tokens(
            texts, definition, chunk_chars, 8 * context_chars
        )
    exploded_counts = F.explode(F.array_repeat("n_tokens", "n_rows"))
    return counts.select("doc_id", "n_bytes", exploded_counts.alias("n_tokens"))


def count_tokens(
    documents: DataFrame,
    tokenizer: str | None = None,
    chunk_chars: int = CHUNK_CHARS,
    context_chars: int = CONTEXT_CHARS,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and the tokenizer's exact `n_tokens` for each input row.

    No BOS or EOS token is added, and a special token's literal text counts as that token.
    `chunk_chars` and `context_chars` don't affect the result. Null or empty text has zero tokens,
    and long texts are not truncated. Null ids, duplicate ids and duplicate rows are preserved.
    Empty input returns no rows, and other columns are ignored regardless of their names.
    """
    definition = read_tokenizer(tokenizer)
    validate_compilable(definition)
    distribute_package(documents.sparkSession)
    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    texts = documents.select(
        *key_columns(), doc_id(), n_bytes, valid_text().alias("text")
    )

    def build_single_chunk_maps(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _build_state_maps(
            _split_into_chunks(batches, definition, np.iinfo(np.int32).max, 1),
            definition,
        )

    is_short = F.col("n_bytes") < chunk_chars
    short_text_maps = texts.filter(is_short).mapInArrow(
        build_single_chunk_maps, _STATE_MAP_SCHEMA
    )
    return short_text_maps.select(
        "doc_id", "n_bytes", _tokens_from_start(F.col("moves"))
    ).union(
        _count_long_text_tokens(
            texts.filter(~is_short), definition, chunk_chars, context_chars
        )
    )
