"""Tokenizer files, and encoding with them inside tasks."""

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from locuslake.llm import arrays

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_MAX_CACHED_WORDS = 500_000
_ENCODE_BATCH_SIZE = 10_000
_PROBE_TEXT = " It's  a\tsmall,\n\nPlain 12 test. OK .\r\n"


def read_tokenizer(path: str | None = None) -> str:
    """The definition in a `tokenizers` file, by default `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`.

    It travels with the tasks, so only the machine that submits the job needs the file.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer that neither truncates nor pads, and keeps to the one core of its task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _normalize_words(texts: pa.StringArray) -> arrays.Words:
    """Fewer distinct words: a final comma or full stop stands apart, and letters are lower-case."""
    words = arrays.Words.split(
        pc.replace_substring_regex(texts, r"([a-z])([.,]\s)", r"\1 \2")
    )
    given = words.vocabulary
    plain = pc.if_else(
        pc.utf8_is_alpha(given), pc.ascii_lower(given), given
    ).dictionary_encode()
    return arrays.Words(
        plain.dictionary, plain.indices.to_numpy()[words.codes], words.offsets
    )


class Encoder:
    """Token ids of texts. If the tokenizer drops white space, each word is encoded only once."""

    def __init__(self, definition: str):
        self._tokenizer = load_tokenizer(definition)
        self._known: dict[str, bytes] = {}
        self._split = next(
            filter(self._keeps_ids, (_normalize_words, arrays.Words.split)), None
        )

    def _keeps_ids(self, split: Callable[[pa.StringArray], arrays.Words]) -> bool:
        """Whether a text's words, split this way, have the same ids as the text."""
        added = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = _PROBE_TEXT + "".join(f"{token} {token.upper()} " for token in added)
        words = split(pa.array([probe]))
        spellings = words.vocabulary.take(words.codes).to_pylist()
        return self._ids([probe])[0] == b"".join(self._ids(spellings))

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            some = texts[start : start + _ENCODE_BATCH_SIZE]
            ids = [
                e.ids
                for e in self._tokenizer.encode_batch_fast(
                    some, add_special_tokens=False
                )
            ]
            offsets = arrays.lengths_to_offsets(list(map(len, ids)))
            found += arrays.to_binary(
                np.fromiter(chain(*ids), "<u4"), offsets
            ).to_pylist()
        return found

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offset of each text among them."""
        if self._split is None:
            return arrays.from_binary(
                pa.array(self._ids(texts.to_pylist()), pa.binary()), "<u4"
            )
        words = self._split(texts)
        spellings = words.vocabulary.to_numpy(zero_copy_only=False)
        encoded = list(map(self._known.get, spellings))
        unknown = [index for index, ids in enumerate(encoded) if ids is None]
        has_room = len(self._known) < _MAX_CACHED_WORDS
        for index, ids in zip(unknown, self._ids(spellings[unknown].tolist())):
            encoded[index] = ids
            if has_room and len(ids) <= 64:
                self._known[spellings[index]] = ids
        ids, offsets = arrays.from_binary(
            pa.array(encoded, pa.binary()).take(words.codes), "<u4"
        )
        return ids, offsets[words.offsets]


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs."""
    return Encoder(definition)
