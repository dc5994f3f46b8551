"""Repair conversation roles at minimum cost and render the conversations in ChatML format.

A valid conversation is an optional system turn, then alternating user and assistant turns, ending
with the assistant. This is modelled as a state machine whose state is the previous turn's role. A
message can keep its role or be relabelled, can be merged into the previous turn, and can have empty
turns inserted before it. Each message therefore defines a matrix of state transition costs, and the
minimum-cost repair is a shortest path through the min-plus product of those matrices.

The product is associative, so a very long conversation is split into parts whose matrices are
combined by tree reduction. The boundary states between parts are then resolved top-down. No task
holds more than one part, and only roles, never message texts, are sent to Python workers.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, lru_cache, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locuslake.llm.corpus import join_summary, text_or_empty
from locuslake.llm.shipping import distribute_package
from locuslake.operators.ranking import rank_within
from locuslake.workspace import materialize

MESSAGES_PER_PART = 1024
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
MERGE_SEPARATOR = "\n\n"
# Common aliases for the three roles in chat logs.
ROLE_ALIASES = {
    "system": ("system", "developer"),
    "user": ("user", "human", "prompter"),
    "assistant": ("assistant", "ai", "bot", "gpt", "model"),
}

_ROLES = (None, "system", "user", "assistant")
_OPENING, _SYSTEM, _USER, _ASSISTANT = _STATES = range(4)
_ALLOWED_TRANSITIONS = {
    _OPENING: (_SYSTEM, _USER),
    _SYSTEM: (_USER,),
    _USER: (_ASSISTANT,),
    _ASSISTANT: (_USER,),
}
# State machine input symbols other than the roles: unknown role and end of conversation.
_UNKNOWN, _END = 0, 4

_CONVERSATION_KEY = ["conv_key", "has_id"]
_STEP_TYPE = pa.struct(
    [("message", pa.int32()), ("role", pa.string()), ("repair", pa.string())]
)


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each repair operation. `label` assigns a role to a message whose role is unknown."""

    merge: int = 2
    relabel: int = 3
    insert: int = 4
    label: int = 1


class _Transition(NamedTuple):
    cost: float
    inserted: tuple[int, ...] = ()
    repair: str = "kept"


@cache
def _best_transition(
    symbol: int, state: int, target: int, costs: RepairCosts
) -> _Transition:
    """Return the minimum-cost transition from `state` to `target` that consumes `symbol`."""
    paths = [()] + [(a,) for a in _ALLOWED_TRANSITIONS[state]]
    paths += [
        (a, b) for a in _ALLOWED_TRANSITIONS[state] for b in _ALLOWED_TRANSITIONS[a]
    ]
    candidates = [_Transition(np.inf)]
    if symbol == _END:
        final_paths = (
            path for path in paths if (state, *path)[-1] == target == _ASSISTANT
        )
        return min(
            candidates
            + [_Transition(costs.insert * len(path), path) for path in final_paths]
        )
    role_cost = (
        0 if symbol == target else costs.label if symbol == _UNKNOWN else costs.relabel
    )
    for path in paths:
        if target in _ALLOWED_TRANSITIONS[(state, *path)[-1]]:
            repair = "kept" if symbol == target else "relabelled"
            candidates.append(
                _Transition(role_cost + costs.insert * len(path), path, repair)
            )
    if state == target != _OPENING:
        repair = "merged" if symbol == target else "relabelled and merged"
        candidates.append(_Transition(role_cost + costs.merge, (), repair))
    return min(candidates)


@cache
def _cost_matrix(symbol: int, costs: RepairCosts) -> np.ndarray:
    return np.array(
        [
            [_best_transition(symbol, a, b, costs).cost for b in _STATES]
            for a in _STATES
        ],
        float,
    )


def _min_plus_product(matrices: Sequence[np.ndarray]) -> list[float]:
    """Return the minimum state-to-state costs across all matrices, flattened in row-major order."""
    return (
        reduce(lambda a, b: (a[:, :, None] + b).min(axis=1), matrices).ravel().tolist()
    )


def _min_cost_path(matrices: Sequence[np.ndarray], first: int, last: int) -> list[int]:
    """Return the states on a minimum-cost path from `first` to `last`, including both endpoints."""
    suffix_costs = [np.where(np.array(_STATES) == last, 0, np.inf)]
    for matrix in matrices[:0:-1]:
        suffix_costs.append((matrix + suffix_costs[-1]).min(axis=1))
    states = [first]
    for matrix, suffix_cost in zip(matrices, reversed(suffix_costs)):
        states.append(int((matrix[states[-1]] + suffix_cost).argmin()))
    return states


@lru_cache(maxsize=1024)
def _repair_part(
    symbols: tuple[int, ...], first: int, last: int, costs: RepairCosts
) -> tuple[int, list]:
    """Return the cost and steps of a part's minimum-cost repair.

    Cached because most conversations share a few role sequences.
    """
    states = _min_cost_path(
        [_cost_matrix(symbol, costs) for symbol in symbols], first, last
    )
    total_cost, steps = 0, []
    for index, (symbol, (state, target)) in enumerate(zip(symbols, pairwise(states))):
        transition = _best_transition(symbol, state, target, costs)
        total_cost += transition.cost
        steps += [(None, _ROLES[role], "inserted") for role in transition.inserted]
        if symbol != _END:
            steps.append((index, _ROLES[target], transition.repair))
    return total_cost, steps


def _resolve_boundary_states(nodes: DataFrame, n_nodes: int, fan_in: int) -> DataFrame:
    """Use each `node`'s cost `matrix` to find its `first` and `last` states on the optimal path."""
    if n_nodes == 1:
        boundary_cols = F.lit(_OPENING).alias("first"), F.lit(_ASSISTANT).alias("last")
        return nodes.select(*_CONVERSATION_KEY, "node", *boundary_cols)

    def to_matrices(flattened: list[list[float]]) -> np.ndarray:
        return np.reshape(flattened, (-1, len(_STATES), len(_STATES)))

    @F.arrow_udf("array<double>")
    def multiply_matrices(groups: pa.Array) -> pa.Array:
        return pa.array(
            [_min_plus_product(to_matrices(group)) for group in groups.to_pylist()]
        )

    @F.arrow_udf("array<int>")
    def find_min_cost_paths(
        groups: pa.Array, first_states: pa.Array, last_states: pa.Array
    ) -> pa.Array:
        rows = zip(
            map(to_matrices, groups.to_pylist()),
            first_states.to_pylist(),
            last_states.to_pylist(),
        )
        return pa.array([_min_cost_path(*row) for row in rows], pa.list_(pa.int32()))

    child_matrices = F.sort_array(F.collect_list(F.struct("node", "matrix")))["matrix"]
    parents = materialize(
        nodes.groupBy(*_CONVERSATION_KEY, F.expr(f"node div {fan_in}").alias("parent"))
        .agg(child_matrices.alias("children"))
        .withColumnRenamed("parent", "node")
        .withColumn("matrix", multiply_matrices("children"))
    )
    states = F.col("states")
    parent_states = _resolve_boundary_states(parents, -(-n_nodes // fan_in), fan_in)
    return (
        parents.join(parent_states, [*_CONVERSATION_KEY, "node"])
        .withColumn("states", find_min_cost_paths("children", "first", "last"))
        .select("*", F.posexplode("children"))
        .select(
            *_CONVERSATION_KEY,
            (F.col("node") * fan_in + F.col("pos")).alias("node"),
            F.get(states, "pos").alias("first"),
            F.get(states, F.col("pos") + 1).alias("last"),
        )
    )


def _group_into_parts(
    messages: DataFrame, part_index: Column, is_last: Column
) -> DataFrame:
    """Return one row per part, with its sorted `messages` and state machine input `symbols`."""
    symbols = F.col("messages.symbol")
    return (
        messages.groupBy(
            *_CONVERSATION_KEY,
            part_index.cast("long").alias("node"),
            is_last.alias("is_last"),
        )
        .agg(F.sort_array(F.collect_list("message")).alias("messages"))
        .withColumn(
            "symbols",
            F.when(F.col("is_last"), F.array_append(symbols, _END)).otherwise(symbols),
        )
    )


def _split_long_conversations(
    messages: DataFrame, max_messages: int, size: int, costs: RepairCosts
) -> DataFrame:
    @F.arrow_udf("array<double>")
    def compute_part_matrices(parts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _min_plus_product([_cost_matrix(s, costs) for s in part])
                for part in parts.to_pylist()
            ]
        )

    # A unique id breaks ties, so even a heavily duplicated message can be split across tasks.
    messages_with_id = materialize(
        messages.withColumn("copy", F.monotonically_increasing_id())
    )
    part_index = F.expr(f"(rank - 1) div {size}")
    is_last = part_index == F.expr(f"(group_size - 1) div {size}")
    ranked = rank_within(messages_with_id, _CONVERSATION_KEY, ["message", "copy"])
    parts = materialize(_group_into_parts(ranked, part_index, is_last))
    nodes = parts.select(
        *_CONVERSATION_KEY, "node", compute_part_matrices("symbols").alias("matrix")
    )
    return parts.join(
        _resolve_boundary_states(nodes, -(-max_messages // size), size),
        [*_CONVERSATION_KEY, "node"],
    )


def _normalize_messages(conversations: DataFrame) -> DataFrame:
    role_name = F.lower(F.btrim("role"))
    symbol = F.lit(_UNKNOWN)
    for role, aliases in ROLE_ALIASES.items():
        symbol = F.when(role_name.isin(*aliases), _ROLES.index(role)).otherwise(symbol)
    conv_id = F.col("conv_id").cast("long")
    turn = F.col("turn").cast("long")
    return conversations.select(
        F.coalesce(conv_id, F.lit(0)).alias("conv_key"),
        conv_id.isNotNull().alias("has_id"),
        F.struct(
            turn.isNull().alias("is_unplaced"),
            turn.alias("turn"),
            symbol.alias("symbol"),
            text_or_empty().alias("text"),
        ).alias("message"),
    )


def _render_step(step: Column, index: Column) -> Column:
    """Render a step's text, prefixed with a turn header or the merge separator."""
    is_first_turn = (index == 0) & (F.col("first") == _OPENING)
    header = F.concat(
        F.when(is_first_turn, "").otherwise(TURN_END),
        F.lit(TURN_START),
        step["role"],
        F.lit("\n"),
    )
    prefix = F.when(step["repair"].endswith("merged"), MERGE_SEPARATOR).otherwise(
        header
    )
    return F.concat(prefix, F.replace(step["text"], F.lit("<|im_"), F.lit("<| im_")))


def format_chats(
    conversations: DataFrame,
    costs: RepairCosts = RepairCosts(),
    part_messages: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Repair and render messages (`conv_id`, `turn`, `role`, `text`) without dropping any.

    Returns one row per `part_messages` messages of a conversation, so all but the longest
    conversations produce a single row. The columns are `conv_id`, the zero-based `part`, the
    rendered `text`, `n_messages`, `n_turns` started in the part, `n_merged`, `n_relabelled`,
    `n_inserted`, the repair `cost`, and the `steps`, each with its original `turn`, final `role`,
    `repair` and `text`. Concatenating a conversation's texts in `part` order gives its transcript.

    Messages are sorted by `turn`, nulls last. Ties are broken by role (unknown, system, user,
    assistant) and then by text; duplicate rows are treated as separate messages. Among equal-cost
    repairs, the one whose roles sort first in that order is chosen. Null text is treated as empty,
    and long text is not truncated. A null or unknown role is assigned the lowest-cost role.
    Messages with a null `conv_id` form one conversation. Turn markers inside a message are escaped
    by inserting a space. Empty input returns no rows, and other columns are ignored regardless of
    their names.
    """
    if part_messages < 2:
        raise ValueError("part_messages must be at least 2")
    distribute_package(conversations.sparkSession)
    messages = _normalize_messages(conversations)
    message_counts = messages.groupBy(_CONVERSATION_KEY).agg(F.count("*").alias("n"))
    long_convs = materialize(message_counts.filter(F.col("n") > part_messages))
    parts = _group_into_parts(
        join_summary(messages, long_convs, _CONVERSATION_KEY, "left_anti"),
        F.lit(0),
        F.lit(True),
    )
    parts = parts.withColumns({"first": F.lit(_OPENING), "last": F.lit(_ASSISTANT)})
    if max_messages := long_convs.agg(F.max("n")).first()[0]:
        long_conv_messages = join_summary(
            messages, long_convs, _CONVERSATION_KEY, "left_semi"
        )
        parts = parts.unionByName(
            _split_long_conversations(
                long_conv_messages, max_messages, part_messages, costs
            )
        )

    @F.arrow_udf(
        "struct<cost long, steps array<struct<message int, role string, repair string>>>"
    )
    def plan_repairs(
        symbols: pa.Array, first_states: pa.Array, last_states: pa.Array
    ) -> pa.Array:
        rows = zip(
            map(tuple, symbols.to_pylist()),
            first_states.to_pylist(),
            last_states.to_pylist(),
        )
        result_type = pa.struct([("cost", pa.int64()), ("steps", pa.list_(_STEP_TYPE))])
        return pa.array([_repair_part(*row, costs) for row in rows], result_type)

    def enrich_step(step: Column) -> Column:
        message = F.get("messages", step["message"])
        return F.struct(
            message["turn"].alias("turn"),
            step["role"].alias("role"),
            step["repair"].alias("repair"),
            F.coalesce(message["text"], F.lit("")).alias("text"),
        )

    def count_steps(repair: str) -> Column:
        return F.size(
            F.filter("steps.repair", lambda step_repair: step_repair.contains(repair))
        ).cast("long")

    suffix = F.when(F.col("is_last"), TURN_END).otherwise("")
    return (
        parts.withColumn("plan", plan_repairs("symbols", "first", "last"))
        .withColumn("steps", F.transform("plan.steps", enrich_step))
        .select(
            F.when(F.col("has_id"), F.col("conv_key")).alias("conv_id"),
            F.col("node").alias("part"),
            F.concat(
                F.array_join(F.transform("steps", _render_step), ""), suffix
            ).alias("text"),
            F.size("messages").cast("long").alias("n_messages"),
            (F.size("steps") - count_steps("merged")).alias("n_turns"),
            count_steps("merged").alias("n_merged"),
            count_steps("relabelled").alias("n_relabelled"),
            count_steps("inserted").alias("n_inserted"),
            "plan.cost",
            "steps",
        )
    )
