"""Greedy clumping: the most significant unassigned hit becomes the lead for hits within a radius.

The algorithm is sequential within a study and chromosome, so groups that are small enough run in a
single task. Larger groups are split into blocks by position. Each pass runs the algorithm in every
block and confirms the leads that don't depend on hits outside it, so even a chain of ties advances
by one block per pass. Both paths give exact results.
"""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locuslake.functions.numbers import floor_to
from locuslake.schema import PARTITION_KEY
from locuslake.workspace import ScratchDirectory, broadcast_if_small, materialize

MAX_HITS_PER_TASK = 1_000_000

_HIT_SCHEMA = "dataset string, study string, chr int, pos bigint, mlogp double"
_CLUMP_SCHEMA = f"{_HIT_SCHEMA}, n_claimed bigint, start_pos bigint, end_pos bigint"

_log = logging.getLogger(__name__)


def _rank_hits_with_neighbors(hits: pa.Table, radius: int) -> list[tuple[int, slice]]:
    """Return each hit's index and the slice of hits within `radius`, most significant first.

    `hits` must be sorted by position.
    """
    pos = hits["pos"].to_numpy()
    order = np.argsort(-hits["mlogp"].to_numpy(), kind="stable")
    starts = np.searchsorted(pos, pos - radius)[order]
    stops = np.searchsorted(pos, pos + radius, side="right")[order]
    return list(zip(order.tolist(), map(slice, starts.tolist(), stops.tolist())))


def _clump_per_partition(hits: DataFrame, radius: int) -> DataFrame:
    def clump_chromosome(group: pa.Table) -> pa.Table:
        group = group.sort_by("pos")
        pos = group["pos"].to_numpy()
        is_unassigned = np.ones(len(pos), dtype=bool)
        clumps = []
        for hit, neighbors in _rank_hits_with_neighbors(group, radius):
            if is_unassigned[hit]:
                member_pos = pos[neighbors][is_unassigned[neighbors]]
                is_unassigned[neighbors] = False
                clumps.append((hit, len(member_pos), member_pos[0], member_pos[-1]))
        leads, *clump_stats = np.array(clumps, dtype=np.int64).T
        names = [*group.column_names, "n_claimed", "start_pos", "end_pos"]
        return pa.table([*group.take(leads).columns, *clump_stats], names)

    return hits.groupBy(*PARTITION_KEY).applyInArrow(clump_chromosome, _CLUMP_SCHEMA)


def _assign_blocks(candidates: DataFrame, radius: int, max_hits: int) -> DataFrame:
    """Assign each hit a `block`, replicating boundary hits to adjacent blocks as `is_guest`."""
    binned = candidates.withColumn("bin", floor_to(F.col("pos"), radius + 1))
    window = Window.partitionBy(*PARTITION_KEY).orderBy("bin")
    nearby_blocks = F.array(
        F.lag("home").over(window), "home", F.lead("home").over(window)
    )
    bins = (
        binned.groupBy(*PARTITION_KEY, "bin")
        .count()
        .withColumn(
            "home", F.floor((F.sum("count").over(window) - F.col("count")) / max_hits)
        )
        .select(
            *PARTITION_KEY,
            "bin",
            "home",
            F.array_distinct(F.array_compact(nearby_blocks)),
        )
        .toDF(*PARTITION_KEY, "bin", "home", "blocks")
    )
    return (
        binned.join(broadcast_if_small(bins), [*PARTITION_KEY, "bin"])
        .withColumn("block", F.explode("blocks"))
        .select(
            *candidates.columns,
            "block",
            (F.col("block") != F.col("home")).alias("is_guest"),
        )
    )


def _resolve_leads(candidates: DataFrame, radius: int, max_hits: int) -> DataFrame:
    """Run one pass: flag newly confirmed leads and drop other hits within `radius` of any lead."""

    def resolve_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("pos")
        is_replica, is_lead = (
            block[name].to_numpy().copy() for name in ("is_guest", "is_lead")
        )
        is_unassigned = np.ones(len(block), dtype=bool)
        is_deferred = is_replica.copy()
        ranked_hits = _rank_hits_with_neighbors(block, radius)
        for hit, neighbors in sorted(
            ranked_hits, key=lambda entry: not is_lead[entry[0]]
        ):
            if is_lead[hit] or (is_unassigned[hit] and not is_deferred[hit]):
                is_lead[hit], is_unassigned[neighbors] = True, False
            elif is_unassigned[hit]:
                is_deferred[neighbors] = True
        flagged = block.select([*PARTITION_KEY, "pos", "mlogp"]).append_column(
            "is_lead", [is_lead]
        )
        return flagged.filter((is_lead | is_unassigned) & ~is_replica)

    blocks = _assign_blocks(candidates, radius, max_hits).groupBy(
        *PARTITION_KEY, "block"
    )
    return blocks.applyInArrow(resolve_block, f"{_HIT_SCHEMA}, is_lead boolean")


def _assign_hits_to_leads(hits: DataFrame, leads: DataFrame, radius: int) -> DataFrame:
    """Build clumps by assigning each hit to the most significant known lead within `radius`."""
    width = radius + 1
    pos_bin = floor_to(F.col("pos"), radius + 1)
    exploded = leads.select(
        *PARTITION_KEY,
        F.explode(F.array(pos_bin - width, pos_bin, pos_bin + width)).alias("bin"),
        F.struct(-F.col("mlogp"), "pos", "mlogp").alias("lead"),
    )
    bin_leads = exploded.groupBy(*PARTITION_KEY, "bin").agg(
        F.collect_list("lead").alias("rivals")
    )
    nearby_leads = F.filter(
        "rivals", lambda lead: F.abs(F.col("pos") - lead["pos"]) <= radius
    )
    return (
        hits.withColumn("bin", pos_bin)
        .join(broadcast_if_small(bin_leads), [*PARTITION_KEY, "bin"])
        .groupBy(*PARTITION_KEY, F.array_min(nearby_leads).alias("lead"))
        .agg(
            F.count("*").alias("n_claimed"),
            F.min("pos").alias("start_pos"),
            F.max("pos").alias("end_pos"),
        )
        .select(
            *PARTITION_KEY,
            "lead.pos",
            "lead.mlogp",
            "n_claimed",
            "start_pos",
            "end_pos",
        )
    )


def clump(
    hits: DataFrame, radius: int, max_hits_per_task: int = MAX_HITS_PER_TASK
) -> DataFrame:
    """Return one row per lead, with the count and position range of the hits in its clump.

    `hits` must have one row per study and position. Ties in `mlogp` go to the lowest position.
    """
    hits = materialize(hits.select(*PARTITION_KEY, "pos", "mlogp"))
    hit_counts = hits.groupBy(*PARTITION_KEY).count()
    skewed_keys = hit_counts.filter(F.col("count") > max_hits_per_task).select(
        *PARTITION_KEY
    )
    if skewed_keys.isEmpty():
        return _clump_per_partition(hits, radius)
    skewed_keys = broadcast_if_small(skewed_keys)
    unskewed, hits = (
        hits.join(skewed_keys, list(PARTITION_KEY), how) for how in ("anti", "semi")
    )
    with ScratchDirectory(hits.sparkSession) as scratch:
        candidates = hits.withColumn("is_lead", F.lit(False))
        while n_unresolved := candidates.filter("NOT is_lead").count():
            _log.info("starting a clumping pass over %d open hits", n_unresolved)
            candidates = scratch.table(
                _resolve_leads(candidates, radius, max_hits_per_task)
            )
        return _clump_per_partition(unskewed, radius).unionByName(
            _assign_hits_to_leads(hits, candidates, radius)
        )
