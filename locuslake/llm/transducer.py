"""Compile a BPE tokenizer with end-of-word suffixes to a deterministic token-counting transducer.

The transducer reads characters. A state is the pre-tokenizer mode, followed by the bytes of the
current word whose tokens could still change. Each transition is annotated with the number of
tokens that its character finalizes. BPE needs only bounded lookahead (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023), so there are finitely many states. There are still too many
to enumerate, so each transition is compiled on first use, as in a lazy DFA.
"""

import json
import re
import unicodedata
from collections import defaultdict
from functools import lru_cache
from itertools import pairwise, repeat
from os.path import commonprefix

from tokenizers import normalizers

from locuslake.llm.vocabulary import load_tokenizer

# Pre-tokenizer modes, also used as character class labels.
START = " "
_LETTER = "a"
_DIGIT = "0"
_OTHER = "!"
_APOSTROPHE = "'"
MAX_TRANSITIONS = 1_500_000

# NFC replaces this character, so it is a safe placeholder for special tokens in prepared text.
_SPECIAL = "\N{ANGSTROM SIGN}"
# The English contractions that the pre-tokenizer treats as words, and its split pattern.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_SPLIT_PATTERN = "|".join(
    (*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+")
)
_NO_MERGE = 1 << 62


def validate_compilable(definition: str) -> dict:
    """Return the parsed tokenizer definition, or raise `ValueError` if it can't be compiled."""
    config = json.loads(definition)
    normalizer_types = [
        step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
    ]
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    if not (
        config["model"].get("end_of_word_suffix")
        and normalizer_types == ["NFC", "Replace", "Lowercase"]
        and [step["type"] for step in pre_tokenizers] == ["Split", "ByteLevel"]
        and pre_tokenizers[0]["pattern"] == {"Regex": _SPLIT_PATTERN}
    ):
        raise ValueError(
            "only a lower-casing, byte-level BPE with word ends can be compiled"
        )
    return config


class CountingTransducer:
    """A lazily compiled transducer that counts BPE tokens.

    States are strings that are portable across processes. Whitespace resets the state to `START`.
    """

    def __init__(self, definition: str, max_transitions: int = MAX_TRANSITIONS):
        config = validate_compilable(definition)
        model = config["model"]
        self._tokenizer = load_tokenizer(definition)
        self._word_end = model["end_of_word_suffix"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        tokens = {token.removesuffix(self._word_end) for token in model["vocab"]}
        self._prefixes = {token[: n + 1] for token in tokens for n in range(len(token))}
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._specials = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._transitions: dict[str, dict[str, tuple[str, int]]] = defaultdict(dict)
        self._targets: dict[tuple[str, int], tuple[str, int]] = {}
        self._n_transitions = 0
        self._max_transitions = max_transitions
        self._symbols = lru_cache(1 << 16)(self._classify)
        self._open_tokens = lru_cache(1 << 17)(
            lambda text: tuple(map(len, self._merge([*text])))
        )
        self._word_count = lru_cache(1 << 17)(self._count_word)

    def prepare(self, text: str) -> str:
        """Normalize text to NFC and replace each special token with a single placeholder."""
        normalize = normalizers.NFC().normalize_str
        return _SPECIAL.join(
            part if unicodedata.is_normalized("NFC", part) else normalize(part)
            for part in self._specials.split(text)
        )

    def run(self, state: str, text: str) -> tuple[str, int]:
        """Consume prepared text and return the resulting state and the number of tokens emitted."""
        transitions, total = self._transitions, 0
        for character in text:
            state, emitted = transitions[character].get(state) or self._compile(
                state, character
            )
            total += emitted
        return state, total

    def states_after(self, context: str) -> set[str]:
        """Return the candidate states after reading a text that ends in `context`.

        A state encodes a suffix of the input, so replaying that suffix reaches it. Only states
        that depend on text before `context` are missed.
        """
        states: set[str] = set()
        for index, character in enumerate(context):
            states = {self.run(state, character)[0] for state in states}
            if index < (len(context) + 1) // 2:
                states.add(self.run(START, character)[0])
                for char_class, encoded in self._symbols(character)[-1:]:
                    if char_class in (_LETTER, _OTHER):
                        states.update(
                            char_class + encoded[n:] for n in range(len(encoded))
                        )
        return states

    def _compile(self, state: str, character: str) -> tuple[str, int]:
        mode = state[0]
        pending = state[1:]
        total = int(character == _SPECIAL)
        for char_class, encoded in self._symbols(character):
            mode, pending, emitted = self._step(mode, pending, char_class, encoded)
            total += emitted
        self._n_transitions += 1
        if self._n_transitions % self._max_transitions == 0:
            self._transitions.clear()
            self._targets.clear()
        target = (mode + pending, total)
        target = self._transitions[character][state] = self._targets.setdefault(
            target, target
        )
        return target

    def _classify(self, character: str) -> list[tuple[str, str]]:
        """Normalize with the tokenizer and return each symbol's class and byte-level encoding."""
        if character == _SPECIAL:
            return [(START, "")]
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        symbols = []
        for symbol in self._tokenizer.normalizer.normalize_str(character):
            if not (pre_tokens := split(symbol)):
                symbols.append((START, ""))
                continue
            matches = [
                char_class
                for char_class in (_LETTER, _OTHER)
                if len(split(char_class + symbol)) == 1
            ]
            symbols.append((matches[0] if matches else _DIGIT, pre_tokens[0][0]))
        return symbols

    def _step(
        self, mode: str, pending: str, char_class: str, encoded: str
    ) -> tuple[str, str, int]:
        emitted = 0
        if mode == _APOSTROPHE:
            word = pending + encoded
            if word in _CONTRACTIONS:
                return START, "", self._word_count(word)
            if encoded and any(
                contraction.startswith(word) for contraction in _CONTRACTIONS
            ):
                return mode, word, 0
            if pending == "'":
                mode = _OTHER
            else:
                mode = _LETTER
                pending = pending[1:]
                emitted = self._word_count("'")
        if char_class != mode or char_class == START:
            pending, emitted = "", emitted + self._word_count(pending)
            if char_class in (START, _DIGIT):
                return START, "", emitted + self._word_count(encoded)
            if encoded == "'":
                return _APOSTROPHE, encoded, emitted
        final_lengths = self._final_tokens(pending := pending + encoded)
        return char_class, pending[sum(final_lengths) :], emitted + len(final_lengths)

    def _final_tokens(self, text: str) -> tuple[int, ...]:
        """Return the lengths of the leading tokens shared by all words that start with `text`.

        The token covering the last byte starts at an offset where the rest of `text` is a token
        prefix. Text before a token boundary is tokenized independently, so the common prefix of
        the tokenizations up to those offsets is final.
        """
        starts = [n for n in range(len(text)) if text[n:] in self._prefixes]
        return (
            commonprefix([self._open_tokens(text[:n]) for n in starts])
            if starts[0]
            else ()
        )

    def _count_word(self, word: str) -> int:
        return len(self._merge([*word[:-1], word[-1] + self._word_end])) if word else 0

    def _merge(self, tokens: list[str]) -> list[str]:
        """Apply BPE merges, always choosing the leftmost occurrence of the lowest-ranked pair."""
        while ranks := list(map(self._ranks.get, pairwise(tokens), repeat(_NO_MERGE))):
            if (min_rank := min(ranks)) == _NO_MERGE:
                break
            index = ranks.index(min_rank)
            tokens[index] += tokens.pop(index + 1)
        return tokens


@lru_cache(maxsize=1)
def shared_transducer(definition: str) -> CountingTransducer:
    """Return a cached transducer shared by all tasks in a Python worker."""
    return CountingTransducer(definition)
