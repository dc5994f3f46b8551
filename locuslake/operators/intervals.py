"""Range joins between positions and genomic intervals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locuslake.functions.numbers import floor_to
from locuslake.operators.variants import position_first
from locuslake.schema import POSITION_KEY

BIN_WIDTH = 250_000


def gene_distance() -> Column:
    """Return the distance from `pos` to the gene spanning `start_pos` to `end_pos`; 0 if inside."""
    return F.greatest(
        F.lit(0), F.col("start_pos") - F.col("pos"), F.col("pos") - F.col("end_pos")
    )


def gene_windows(genes: DataFrame, margin: int) -> DataFrame:
    """Return `gene`, `chr` and the gene's range padded by `margin` on both sides.

    The padded bounds are `window_start` and `window_end`.
    """
    return genes.select(
        "gene",
        "chr",
        (F.col("start_pos") - margin).alias("window_start"),
        (F.col("end_pos") + margin).alias("window_end"),
    )


def join_windows(
    points: DataFrame, windows: DataFrame, position_col: str = "pos", how: str = "inner"
) -> DataFrame:
    """Join each point to every window on the same `chr` that contains it, bounds inclusive.

    Joining on chromosome alone would compare each point with every window on it. Instead, each
    window is exploded into the fixed-width bins it overlaps, and the bin is added to the join key.
    """
    start = F.col("window_start")
    end = F.col("window_end")
    bins = F.sequence(
        floor_to(start, BIN_WIDTH), floor_to(end, BIN_WIDTH), F.lit(BIN_WIDTH)
    )
    binned = (
        windows.filter(start <= end)
        .withColumn("bin", F.explode(F.when(start <= end, bins)))
        .withColumnRenamed("chr", "window_chr")
    )
    join_condition = (
        (F.col("chr") == F.col("window_chr"))
        & (floor_to(F.col(position_col), BIN_WIDTH) == F.col("bin"))
        & F.col(position_col).between(start, end)
    )
    return points.join(binned, join_condition, how).drop("window_chr", "bin")


def find_nearest_genes(positions: DataFrame, genes: DataFrame) -> DataFrame:
    """Return the nearest `gene` and its `distance` for each distinct position.

    Ties go to the gene whose name sorts first.

    A gene can't be the nearest to a position before an earlier gene's start or after a later
    gene's end. Each gene is therefore only a candidate in the window between those two points,
    with no limit on distance. Positions beyond a chromosome's outermost genes are clamped to that
    boundary for the lookup.
    """
    by_chr = Window.partitionBy("chr")
    earlier = by_chr.orderBy("start_pos").rangeBetween(Window.unboundedPreceding, -1)
    later = by_chr.orderBy(F.desc("end_pos")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    is_valid_range = F.col("start_pos") <= F.col("end_pos")
    min_pos = F.min(F.least("start_pos", "end_pos"))
    max_pos = F.max(F.greatest("start_pos", "end_pos"))
    search_windows = genes.withColumns(
        {
            "window_start": F.coalesce(
                F.max(F.when(is_valid_range, F.col("start_pos"))).over(earlier),
                min_pos.over(by_chr),
            ),
            "window_end": F.coalesce(
                F.min(F.when(is_valid_range, F.col("end_pos"))).over(later),
                max_pos.over(by_chr),
            ),
        }
    )
    chr_bounds = genes.groupBy("chr").agg(
        min_pos.alias("first_edge"), max_pos.alias("last_edge")
    )
    clamped_positions = positions.join(chr_bounds, "chr", "left").withColumn(
        "probe", F.least(F.greatest("pos", "first_edge"), "last_edge")
    )
    distance = F.when(F.col("gene").isNotNull(), gene_distance())
    return (
        join_windows(clamped_positions, search_windows, "probe", "left")
        .groupBy(position_first(*POSITION_KEY))
        .agg(F.min(F.struct(distance.alias("distance"), "gene")).alias("nearest"))
        .select(*POSITION_KEY, "nearest.gene", "nearest.distance")
    )
