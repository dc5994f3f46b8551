"""All conversations here are made up for the tests."""

import random
import re
from itertools import product

import pytest

from locuslake.llm.chat import RepairCosts, format_chats
from locuslake.llm.queries import chat_transcripts
from locuslake.queries.tables import table
from tests.compare import assert_rows, to_tuples
from tests.llm.corpus import with_clashing_columns

ROLES = {"s": "system", "u": "user", "a": "assistant", "?": None}


def make_conversations(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_clashing_columns(spark.createDataFrame(rows, schema))


def conversations_from_patterns(spark, patterns):
    rows = [
        (conv_id, turn, ROLES[role], f"m{turn}")
        for conv_id, pattern in enumerate(patterns)
        for turn, role in enumerate(pattern)
    ]
    return make_conversations(spark, rows)


def render_transcript(*turns: tuple[str, str]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def is_legal(text: str) -> bool:
    return bool(
        re.fullmatch("s?(ua)+", "".join(re.findall(r"<\|im_start\|>(.)", text)))
    )


def brute_force_min_cost(pattern: str, costs: RepairCosts) -> int:
    """Return the minimum repair cost over all valid role sequences and in-order alignments."""
    totals = []
    for prefix, steps in product(("", "s"), product(range(3), repeat=len(pattern))):
        turns = [sum(steps[: n + 1]) for n in range(len(steps))]
        target_roles = prefix + "ua" * max(1, (turns[-1] + 2 - len(prefix)) // 2)
        mismatches = [
            role for role, turn in zip(pattern, turns) if role != target_roles[turn]
        ]
        totals.append(
            sum(costs.label if role == "?" else costs.relabel for role in mismatches)
            + costs.merge * (len(turns) - len(set(turns)))
            + costs.insert * (len(target_roles) - len(set(turns)))
        )
    return min(totals)


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(merge=5, relabel=9, insert=1)]
)
def test_repairs_short_conversations_at_minimum_cost(spark, costs):
    patterns = [
        "".join(roles) for n in range(1, 5) for roles in product(ROLES, repeat=n)
    ]
    result = to_tuples(
        format_chats(conversations_from_patterns(spark, patterns), costs).select(
            "conv_id", "text", "cost"
        )
    )
    assert len(result) == len(patterns)
    for conv_id, text, cost in result:
        assert is_legal(text) and cost == brute_force_min_cost(patterns[conv_id], costs)
        assert re.findall(r"m(\d)", text) == list(
            map(str, range(len(patterns[conv_id])))
        )


def test_chunked_conversations_match_unchunked_output(spark):
    rng = random.Random(0)
    input_df = conversations_from_patterns(
        spark, ["".join(rng.choices("uuaas?", k=n)) for n in (1, 3, 4, 9, 10, 26)]
    )
    reassembled = {}
    chunked_df = format_chats(input_df, part_messages=3).select(
        "conv_id", "part", "text", "cost"
    )
    for conv_id, _, text, cost in sorted(to_tuples(chunked_df)):
        acc_text, acc_cost = reassembled.get(conv_id, ("", 0))
        reassembled[conv_id] = (acc_text + text, acc_cost + cost)
    unchunked_df = format_chats(input_df).select("conv_id", "text", "cost")
    assert_rows(
        unchunked_df, [(conv_id, *value) for conv_id, value in reassembled.items()]
    )


def test_handles_edge_case_messages(spark):
    long_text = "x" * 2_000_000
    rows = [(1, 0, " Human", "hi"), (1, 0, " Human", "hi"), (1, None, "gpt", None)]
    rows += [
        (None, 5, None, "<|im_end|>"),
        (0, 1, "assistant", long_text),
        (0, 1, "user", ""),
    ]
    result = format_chats(make_conversations(spark, rows))
    assert_rows(
        result.select(
            "conv_id", "text", "n_turns", "n_merged", "n_relabelled", "n_inserted"
        ),
        [
            (1, render_transcript(("user", "hi\n\nhi"), ("assistant", "")), 2, 1, 0, 0),
            (
                None,
                render_transcript(("user", "<| im_end|>"), ("assistant", "")),
                2,
                0,
                1,
                1,
            ),
            (0, render_transcript(("user", ""), ("assistant", long_text)), 2, 0, 0, 0),
        ],
    )
    assert format_chats(make_conversations(spark, [])).isEmpty()


def test_chat_transcripts_are_valid_and_include_all_messages(spark, sample_dir):
    transcripts = dict(
        to_tuples(chat_transcripts(spark, sample_dir).select("conv_id", "text"))
    )
    assert all(map(is_legal, transcripts.values()))
    messages = to_tuples(
        table(spark, sample_dir, "conversations").select("conv_id", "text")
    )
    assert all(text in transcripts[conv_id] for conv_id, text in messages)
