"""Quality filtering with weak supervision, using only built-in DataFrame functions.

Each rule is a labeling function that checks one signal and votes good, votes bad or abstains. Rules
are assumed to be conditionally independent, each with its own unknown accuracy (Ratner et al.,
"Data Programming", 2016). Expectation-maximisation estimates the accuracies from rule agreement
across the corpus, without labels, and each document is scored by its posterior probability of
being good. A single unreliable rule therefore can't reject a document that the others label good.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locuslake.llm.corpus import (
    DOCUMENT_KEY,
    doc_id,
    key_columns,
    bind_once,
    text_or_empty,
    exclude_documents,
)
from locuslake.workspace import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WORDS = 5
# Fitting collects only the distinct vote patterns to the driver, so this caps it at 3 ** 13 rows.
MAX_RULES = 13

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with as be "
    "der die und den von zu das mit sich des auf für ist nicht "
    "de la le et les un une du en est que pour dans qui "
    "el y los las del se por con una para no"
).split()
# Common English insults.
INSULTS = (
    "asshole bastard bitch clown disgusting dumbass idiot imbecile loser moron pathetic scum "
    "stupid trash worthless"
).split()

# In Java regexes, \s matches only ASCII whitespace and \S matches everything else.
_WORD_PATTERN = r"\S++"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NON_LETTER_PATTERN = r"[^\s\p{L}\p{M}]"
_WORD_WITHOUT_LETTER_PATTERN = r"\s[^\s\p{L}]++(?!\S)"
_INSULT_PATTERN = rf"(?i)\s(?:{'|'.join(INSULTS)})s?\b"
_PUNCTUATION_RUN_PATTERN = r"[!?#*$%&|<>=~^]{2,}+"
_SENTENCE_END_PATTERN = r"""[.!?…。！？]["'”’»)]*+\s*+$"""

_INITIAL_ACCURACY = 0.8
_PRIOR_VOTES = 10
# Rules are assumed to beat chance. The lower bound keeps EM from swapping the good and bad labels.
_MIN_ACCURACY, _MAX_ACCURACY = 0.55, 0.99
_MAX_EM_STEPS = 200
_EM_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Rule:
    """Two SQL predicates on `compute_text_signals` columns. The rule abstains if neither holds."""

    name: str
    bad: str
    good: str = "false"


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    Rule(
        "letters",
        "n_non_letters > 0.25 * word_chars",
        "n_non_letters <= 0.1 * word_chars",
    ),
    Rule(
        "wordless",
        "n_letterless_words > 0.2 * n_words",
        "n_letterless_words <= 0.05 * n_words",
    ),
    Rule(
        "stop_words",
        "n_stop_words < 0.03 * (n_words - 20)",
        "n_stop_words >= 0.1 * n_words",
    ),
    Rule("punctuation_runs", "n_punctuation_runs > 0.1 * n_words"),
    Rule("capitals", "n_capitals > 0.5 * (word_chars - n_non_letters)"),
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"),
    Rule(
        "sentences",
        "n_sentence_lines < 0.3 * n_lines",
        "n_sentence_lines >= 0.8 * n_lines",
    ),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", "n_repeat_words > 0.15 * n_words"),
    Rule("length", "n_words < 25"),
    Rule("insults", "n_insults > 0"),
)


def _elements_with_duplicate_key(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that share their key with an adjacent element."""

    def has_duplicate_key(keys: Column, index: Column) -> Column:
        return F.get(keys, index).isin(F.get(keys, index - 1), F.get(keys, index + 1))

    def select_duplicates(values: Column) -> Column:
        keys = F.transform(values, lambda value: key(value))
        return bind_once(
            keys,
            lambda bound_keys: F.filter(
                values, lambda _, index: has_duplicate_key(bound_keys, index)
            ),
        )

    return bind_once(sorted_array, select_duplicates)


def _count_words_in_repeats(words: Column) -> Column:
    """Count the words covered by n-grams of `REPEAT_WORDS` words that occur more than once.

    Hashing rules out most texts and most n-grams. The remaining candidates are compared exactly.
    """
    n_windows = F.size(words) - REPEAT_WORDS + 1
    shifted = (F.slice(words, offset + 1, n_windows) for offset in range(REPEAT_WORDS))
    window_hashes = F.transform(F.arrays_zip(*shifted), lambda window: F.hash(window))

    def get_ngram(packed_key: Column) -> Column:
        position = packed_key.bitwiseAND((1 << 31) - 1).cast("int")
        text = F.concat_ws(
            " ", *(F.get(words, position + offset) for offset in range(REPEAT_WORDS))
        )
        return F.struct(text.alias("text"), position.alias("place"))

    def count_covered_words(starts: Column) -> Column:
        deltas = F.transform(
            starts, lambda start, index: start - F.get(starts, index - 1)
        )
        return F.aggregate(
            deltas,
            F.lit(0),
            lambda acc, delta: acc + F.least(delta, F.lit(REPEAT_WORDS)),
        )

    def count_repeated_words(hashes: Column) -> Column:
        packed_keys = F.transform(
            hashes,
            lambda hash_value, position: F.shiftleft(hash_value.cast("long"), 32)
            + position,
        )
        candidates = _elements_with_duplicate_key(
            F.sort_array(packed_keys), lambda key: F.shiftright(key, 32)
        )
        repeats = _elements_with_duplicate_key(
            F.sort_array(F.transform(candidates, get_ngram)),
            lambda ngram: ngram["text"],
        )
        all_distinct = F.size(F.array_distinct(hashes)) == n_windows
        return F.when(all_distinct, 0).otherwise(
            bind_once(F.sort_array(repeats["place"]), count_covered_words)
        )

    return F.when(n_windows < 2, 0).otherwise(
        bind_once(window_hashes, count_repeated_words)
    )


def compute_text_signals(documents: DataFrame) -> DataFrame:
    """Return each row's key, `doc_id` and the counts used by the rules. Requires no shuffle."""

    def count_matches(pattern: str) -> Column:
        # Prepend a space so that every word follows whitespace, which is faster to match.
        return F.regexp_count(F.concat(F.lit(" "), "text"), F.lit(pattern))

    def compute_word_signals(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            _count_words_in_repeats(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda word: word.isin(STOP_WORDS))).alias(
                "n_stop_words"
            ),
        )

    def compute_line_signals(lines: Column) -> Column:
        sentences = F.filter(
            lines, lambda line: F.right(line, F.lit(8)).rlike(_SENTENCE_END_PATTERN)
        )
        return F.struct(
            F.size(lines).alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
            F.size(sentences).alias("n_sentence_lines"),
        )

    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
    counts = (
        documents.select(*key_columns(), doc_id(), text_or_empty().alias("text"))
        .select(
            *DOCUMENT_KEY,
            "doc_id",
            count_matches(_SYMBOL_PATTERN).alias("n_symbols"),
            count_matches(_NON_LETTER_PATTERN).alias("n_non_letters"),
            count_matches(r"\p{Lu}").alias("n_capitals"),
            count_matches(_WORD_WITHOUT_LETTER_PATTERN).alias("n_letterless_words"),
            count_matches(_PUNCTUATION_RUN_PATTERN).alias("n_punctuation_runs"),
            count_matches(_INSULT_PATTERN).alias("n_insults"),
            bind_once(
                F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0),
                compute_word_signals,
            ).alias("words"),
            bind_once(lines, compute_line_signals).alias("lines"),
        )
        .select("*", "words.*", "lines.*")
        .drop("words", "lines")
    )
    return counts.withColumns(
        {
            name: F.col(name).cast("long")
            for name in counts.columns
            if name not in DOCUMENT_KEY
        }
    )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each rule's accuracy when it doesn't abstain."""

    good_share: float
    accuracies: tuple[float, ...]

    def log_odds(self, votes: Sequence[int] | Sequence[Column]) -> float | Column:
        weighted = (
            vote * _log_odds(accuracy) for vote, accuracy in zip(votes, self.accuracies)
        )
        return sum(weighted, _log_odds(self.good_share))


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Fit the label model by expectation-maximisation on document counts per vote pattern."""
    model = LabelModel(0.5, (_INITIAL_ACCURACY,) * n_rules)
    for _ in range(_MAX_EM_STEPS):
        n_good, n_correct = 1.0, [_PRIOR_VOTES * _INITIAL_ACCURACY] * n_rules
        n_votes = [_PRIOR_VOTES] * n_rules
        for votes, count in sorted(pattern_counts.items()):
            posterior = 1 / (1 + math.exp(-model.log_odds(votes)))
            n_good += count * posterior
            for rule_index, vote in enumerate(votes):
                if vote != ABSTAIN:
                    n_votes[rule_index] += count
                    n_correct[rule_index] += count * (
                        posterior if vote == GOOD else 1 - posterior
                    )
        accuracies = (
            min(max(correct / total, _MIN_ACCURACY), _MAX_ACCURACY)
            for correct, total in zip(n_correct, n_votes)
        )
        previous_model, model = model, LabelModel(
            n_good / (sum(pattern_counts.values()) + 2), tuple(accuracies)
        )
        old_params, new_params = (
            (fit.good_share, *fit.accuracies) for fit in (previous_model, model)
        )
        if math.dist(old_params, new_params) < _EM_TOLERANCE:
            break
    return model


@dataclass(frozen=True)
class QualityResult:
    verdicts: DataFrame
    model: LabelModel


def evaluate_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> QualityResult:
    """Fit the rule accuracies on all documents, then score and classify each document.

    `verdicts` has one row per input row, with its signals, `objections` (the names of the rules
    that voted bad), the posterior `quality`, `base_failed` and `kept`. A text fails the base filter
    if it has fewer than `MIN_WORDS` words, or more than `MAX_REPEAT_PERCENT` percent of them are in
    repeated n-grams. Any other text is kept if its quality is at least `min_probability`.

    Null or empty texts have no words and fail the base filter. Long texts are not truncated. Null
    and duplicate ids pass through, and duplicate rows each contribute to the fit. Empty input
    returns no rows, and other columns are ignored regardless of name.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    signals = materialize(compute_text_signals(documents))
    votes = [
        F.when(F.expr(rule.bad), BAD).when(F.expr(rule.good), GOOD).otherwise(ABSTAIN)
        for rule in rules
    ]
    pattern_counts = (
        signals.filter("n_words > 0").groupBy(F.array(*votes)).count().collect()
    )
    model = fit_label_model(
        {tuple(pattern): count for pattern, count in pattern_counts}, len(rules)
    )

    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    failed_rules = F.array(*(F.when(F.expr(rule.bad), rule.name) for rule in rules))
    verdicts = signals.withColumns(
        {
            "objections": F.array_compact(failed_rules),
            "quality": 1 / (1 + F.exp(-model.log_odds(votes))),
            "base_failed": (n_words < MIN_WORDS) | is_repetitive,
        }
    ).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= min_probability))
    return QualityResult(verdicts, model)


def drop_low_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, preserving all columns."""
    verdicts = evaluate_quality(documents, rules, min_probability).verdicts
    return exclude_documents(documents, verdicts.filter("NOT kept"))
