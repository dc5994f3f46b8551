import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from locuslake.llm.quality import (
    drop_low_quality,
    fit_label_model,
    evaluate_quality,
    compute_text_signals,
)
from locuslake.llm.queries import quality_verdicts
from locuslake.queries.tables import table
from tests.compare import assert_rows
from tests.llm.corpus import make_documents, edge_case_rows, random_prose, random_words

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(doc_id: int | None, text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_signals_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "A ",
        "\n",
        "\r\n",
        "#|",
        "😀\xa0",
        "\x0b",
        "\x85",
        "\x1c",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(90)))) for n in range(300)
    ]
    rows += [
        (500, "x " * 6),
        (501, "x " * 5),
        (502, "a b c " * 30_000),
        *edge_case_rows(),
    ]
    verdicts_df = evaluate_quality(make_documents(spark, rows)).verdicts
    assert_rows(
        verdicts_df.select("doc_id", *BASE_COLUMNS), [brute_force(*row) for row in rows]
    )
    assert verdicts_df.where("kept AND base_failed").isEmpty()


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(0)
    accuracies = (0.95, 0.85, 0.75, 0.6)
    pattern_counts = Counter()
    for _ in range(30_000):
        true_label = 1 if rng.random() < 0.7 else -1
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        pattern_counts[tuple(vote if rng.random() < 0.8 else 0 for vote in votes)] += 1
    model = fit_label_model(pattern_counts, len(accuracies))
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.7, *accuracies), abs=0.02
    )


def test_tolerates_single_failed_rule_but_drops_corrupted_documents(spark):
    # The last three texts are deliberately corrupted.
    rows = [(n, random_prose(n, 80)) for n in range(40)] + [
        (40, random_prose(40, 80).replace(".", ""))
    ]
    rows += [
        (50, "### ".join(random_words(50, 80))),
        (51, " | ".join(random_words(51, 80))),
    ]
    rows += [(52, "!! ".join(random_words(52, 80)).upper())]
    corpus_df = make_documents(spark, rows)
    assert evaluate_quality(corpus_df).verdicts.where(
        "doc_id = 40"
    ).first().objections == ["sentences"]
    filtered_df = drop_low_quality(corpus_df)
    assert filtered_df.columns == corpus_df.columns
    assert_rows(filtered_df.select("doc_id"), [(n,) for n in range(41)])


def test_signals_plan_has_no_python_udf_or_shuffle(spark, sample_dir, capsys):
    compute_text_signals(table(spark, sample_dir, "documents")).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_empty_table(spark):
    assert evaluate_quality(make_documents(spark, [])).verdicts.isEmpty()


def test_verdicts_match_held_out_labels(spark, sample_dir):
    verdicts_df = quality_verdicts(spark, sample_dir).drop("quality")
    labelled_df = verdicts_df.join(table(spark, sample_dir, "labels"), "doc_id")
    is_correct = F.col("kept") == (F.col("quality") == 1)
    assert (
        labelled_df.where("NOT base_failed")
        .agg(F.avg(is_correct.cast("int")))
        .first()[0]
        > 0.98
    )
    assert labelled_df.where("n_insults > 0").agg(F.avg("toxic")).first()[0] == 1
