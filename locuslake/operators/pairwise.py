"""Compute sums for all pairs of studies as products of a tall matrix with itself.

The matrix has a column per study and a row per variant or sketch bucket. A self-join would emit
every pair of studies once per row. Instead, rows are partitioned across tasks, each task multiplies
dense chunks of its rows, and only the partial sums per pair are shuffled.

Studies are grouped into panels, and a task processes one tile (a pair of panels) at a time, so its
memory use doesn't grow with the number of studies either.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locuslake.schema import STUDY_KEY
from locuslake.workspace import freeze, _hint_broadcast_if_small

PANEL_WIDTH = 512
PAIR = ("dataset_a", "study_a", "dataset_b", "study_b")

# Takes two dense chunks with the same rows and NaN for missing cells. Returns one matrix per sum,
# with a row per study in the first chunk and a column per study in the second.
Kernel = Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]]

_TILE_KEY = ("panel_a", "panel_b")


def _detect_key_changes(cells: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Return a mask of the sorted rows that differ from the previous row in any of `columns`."""
    differs = [
        pc.not_equal(cells[name][1:], cells[name][:-1]).to_numpy() for name in columns
    ]
    return np.concatenate([[False], np.any(differs, axis=0)])


def _rebatch_on_row_boundaries(
    batches: Iterable[pa.RecordBatch], row_key: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch sorted input so that no chunk spans multiple tiles or splits a matrix row."""
    buffer = []
    for batch in filter(len, batches):
        cells = pa.Table.from_batches([*buffer, batch])
        last_row_start = np.flatnonzero(
            _detect_key_changes(cells, [*_TILE_KEY, *row_key])
        ).max(initial=0)
        bounds = sorted(
            {0, *np.flatnonzero(_detect_key_changes(cells, _TILE_KEY)), last_row_start}
        )
        yield from (cells[start:stop] for start, stop in itertools.pairwise(bounds))
        buffer = cells[last_row_start:].to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def _iter_dense_chunks(
    cells: pa.Table, row_key: Sequence[str], width: int
) -> Iterator[np.ndarray]:
    """Yield the cells of one tile as two dense matrices, one per panel."""
    sizes = pc.list_value_length(cells["slots"]).to_numpy()
    row = np.cumsum(_detect_key_changes(cells, row_key)).repeat(sizes)
    panel = cells["panel"].to_numpy().repeat(sizes)
    slot, value = (
        pc.list_flatten(cells[name]).to_numpy() for name in ("slots", "values")
    )
    for panel_id in _get_tile_key(cells):
        chunk = np.full((row[-1] + 1, width), np.nan)
        in_panel = panel == panel_id
        chunk[row[in_panel], slot[in_panel]] = value[in_panel]
        yield chunk


def _get_tile_key(cells: pa.Table) -> tuple[int, ...]:
    return tuple(cells[name][0].as_py() for name in _TILE_KEY)


def _aggregate_tiles(
    batches: Iterable[pa.RecordBatch],
    row_key: Sequence[str],
    width: int,
    kernel: Kernel,
    sum_cols: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums per pair of study ids, one batch for each tile in the partition."""
    for (panel_a, panel_b), chunks in itertools.groupby(
        _rebatch_on_row_boundaries(batches, row_key), _get_tile_key
    ):
        totals = sum(
            np.array(kernel(*_iter_dense_chunks(chunk, row_key, width)), float)
            for chunk in chunks
        )
        slot_a, slot_b = np.indices((width, width)).reshape(2, -1)
        id_a, id_b = panel_a * width + slot_a, panel_b * width + slot_b
        columns = [id_a, id_b, *totals.reshape(len(sum_cols), -1)]
        yield pa.record_batch(
            [col[id_a <= id_b] for col in columns], ["id_a", "id_b", *sum_cols]
        )


def _assign_panel_slots(
    studies: DataFrame, panel_width: int
) -> tuple[DataFrame, int, int]:
    """Assign each study a `panel` and `slot`; return the assignments, panel count and width."""
    studies = freeze(studies)
    n_panels = max(1, math.ceil(studies.count() / panel_width))
    panel = F.pmod(F.hash(*STUDY_KEY), F.lit(n_panels))
    slot = F.row_number().over(Window.partitionBy(panel).orderBy(*STUDY_KEY)) - 1
    study_slots = freeze(studies.withColumns({"panel": panel, "slot": slot}))
    max_slot = study_slots.agg(F.max("slot")).first()[0] or 0
    return _hint_broadcast_if_small(study_slots), n_panels, max_slot + 1


def pack_panels(
    panel_cells: DataFrame, row_key: Sequence[str], n_panels: int
) -> DataFrame:
    """Collect `slot` and `value` into arrays, with one output row per matrix row and panel.

    This shrinks the data replicated to every other panel. With a single panel nothing is
    replicated, so the aggregation is skipped and each cell gets single-element arrays.
    """
    pack = F.collect_list if n_panels > 1 else F.array
    arrays = pack("slot").alias("slots"), pack("value").alias("values")
    if n_panels > 1:
        return panel_cells.groupBy(*row_key, "panel").agg(*arrays)
    return panel_cells.select(*row_key, "panel", *arrays)


def compute_pairwise_sums(
    cells: DataFrame,
    studies: DataFrame,
    row_key: Sequence[str],
    value: Column,
    kernel: Kernel,
    sum_cols: Sequence[str],
    panel_width: int = PANEL_WIDTH,
) -> DataFrame:
    """Compute the kernel's sums for each unordered pair of `studies`, including self-pairs.

    `cells` must have at most one row per study and non-null `row_key`. The order within a pair
    is arbitrary; see `canonicalize_pairs`.
    """
    study_slots, n_panels, width = _assign_panel_slots(studies, panel_width)
    # When there are few tiles, split each by row hash so that every task has work.
    n_tasks = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splits_per_tile = math.ceil(8 * n_tasks / (n_panels * (n_panels + 1) / 2))
    # A single numeric key that orders tiles and distinguishes most rows keeps the sort cheap.
    tile_id = F.col("panel_a").cast("bigint") * n_panels + F.col("panel_b")
    sort_key = F.shiftleft(tile_id, 32) + F.hash(*row_key)
    value_or_nan = F.coalesce(value.cast("double"), F.lit(math.nan))
    tiled = (
        pack_panels(
            cells.join(study_slots, list(STUDY_KEY)).withColumn("value", value_or_nan),
            row_key,
            n_panels,
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(n_panels - 1))))
        .select(
            F.least("panel", "partner").alias("panel_a"),
            F.greatest("panel", "partner").alias("panel_b"),
            *row_key,
            "panel",
            "slots",
            "values",
        )
        .repartition(*_TILE_KEY, F.pmod(F.xxhash64(*row_key), F.lit(splits_per_tile)))
        .sortWithinPartitions(sort_key, *row_key)
    )
    schema = ", ".join(
        ["id_a bigint, id_b bigint", *(f"{name} double" for name in sum_cols)]
    )
    sums = (
        tiled.mapInArrow(
            lambda batches: _aggregate_tiles(batches, row_key, width, kernel, sum_cols),
            schema,
        )
        .groupBy("id_a", "id_b")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )
    ids = study_slots.select(F.col("panel") * width + F.col("slot"), *STUDY_KEY)
    for side in "ab":
        sums = sums.join(
            ids.toDF(f"id_{side}", f"dataset_{side}", f"study_{side}"), f"id_{side}"
        )
    return sums.select(*PAIR, *sum_cols)


def canonicalize_pairs(pairs: DataFrame, *symmetric_cols: Column | str) -> DataFrame:
    """Drop self-pairs and put the smaller study key first in each pair.

    `symmetric_cols` are passed through and must not depend on the order within a pair.
    """
    a, b = (
        F.struct(*(F.col(f"{name}_{side}").alias(name) for name in STUDY_KEY))
        for side in "ab"
    )
    sides = {"a": F.least(a, b), "b": F.greatest(a, b)}
    pair_cols = [
        sides[side][name].alias(f"{name}_{side}")
        for side in sides
        for name in STUDY_KEY
    ]
    return pairs.filter(a != b).select(*pair_cols, *symmetric_cols)
