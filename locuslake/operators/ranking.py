"""Skew-tolerant ranks and running aggregates over groups of any size.

A standard window sorts each group in a single task, and one study can be a third of the lake.
These operators split each group into consecutive slices, process them in parallel and combine the
results using a small table of per-slice totals. Grouping columns must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locuslake.functions.numbers import floor_to
from locuslake.workspace import broadcast_if_small, materialize

SLICE_ROWS = 1 << 18


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    slice_rows: int | None = None,
) -> DataFrame:
    """Add `rank`, the 1-based row number within each group sorted by `order`, and `group_size`.

    If `slice_rows` is set, also add a `slice` ID that increases with `rank` and covers at most that
    many rows. The sorted rows are then bucketed by slice, so running aggregates avoid a shuffle.
    """
    slice_cols = {"slice": floor_to(F.col("place"), slice_rows)} if slice_rows else {}
    sorted_df = materialize(
        df.repartitionByRange(*group_cols, *order)
        .sortWithinPartitions(*group_cols, *order)
        .withColumns(
            {
                "range_id": F.spark_partition_id(),
                "place": F.monotonically_increasing_id(),
            }
        )
        .withColumns(slice_cols),
        bucket_by=[*group_cols, "slice"] if slice_cols else (),
    )
    group_window = Window.partitionBy(*group_cols)
    rows_before = F.sum("n").over(group_window.orderBy("range_id")) - F.col("n")
    offsets_df = (
        sorted_df.groupBy(*group_cols, "range_id")
        .agg(F.count("*").alias("n"), F.min("place").alias("first_place"))
        .select(
            *group_cols,
            "range_id",
            (rows_before - F.col("first_place") + 1).alias("shift"),
            F.sum("n").over(group_window).alias("group_size"),
        )
    )
    return sorted_df.join(
        broadcast_if_small(offsets_df), [*group_cols, "range_id"]
    ).select(
        *df.columns,
        (F.col("place") + F.col("shift")).alias("rank"),
        "group_size",
        *slice_cols,
    )


def _with_running_aggregates(
    ranked_df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    agg_func: Callable[[Column], Column],
    slice_rows: int,
) -> DataFrame:
    """Add the running aggregate within each slice and the aggregate of all preceding slices.

    An existing `slice` column is reused. Otherwise, rows are split into slices of `slice_rows`.
    """
    sliced_df = ranked_df
    if "slice" not in ranked_df.columns:
        sliced_df = ranked_df.withColumn("slice", floor_to(F.col("rank"), slice_rows))
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals_df = (
        sliced_df.groupBy(*group_cols, "slice")
        .agg(agg_func(value).alias("total"))
        .select(
            *group_cols,
            "slice",
            agg_func(F.col("total")).over(preceding_window).alias("before_slice"),
        )
    )
    running_window = (
        Window.partitionBy(*group_cols, "slice")
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return sliced_df.withColumn("in_slice", agg_func(value).over(running_window)).join(
        broadcast_if_small(preceding_totals_df), [*group_cols, "slice"]
    )


def running_sum(
    ranked_df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    output_col: str,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add the cumulative sum of `value` per group, up to and including the current `rank`."""
    total = F.coalesce("before_slice", F.lit(0)) + F.col("in_slice")
    partials_df = _with_running_aggregates(
        ranked_df, group_cols, value, F.sum, slice_rows
    )
    return partials_df.select(*ranked_df.columns, total.alias(output_col))


def running_min(
    ranked_df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    output_col: str,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add the cumulative minimum of `value` per group, up to and including the current `rank`."""
    partials_df = _with_running_aggregates(
        ranked_df, group_cols, value, F.min, slice_rows
    )
    return partials_df.select(
        *ranked_df.columns, F.least("before_slice", "in_slice").alias(output_col)
    )
