"""Streaming aggregations over incoming rows, objects and downloads.

No watermark is set because late data must always be counted. State still stays small: it holds
one row per study, partition or hour, never one per input row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from locuslake.analysis.listing import classify_objects
from locuslake.functions.numbers import is_significant
from locuslake.operators.harmonize import harmonize_trait_rows
from locuslake.operators.variants import filter_site_rows
from locuslake.schema import CHROMOSOMES, STUDY_KEY
from locuslake.session import overridden
from locuslake.sources.downloads import is_http_ok
from locuslake.sources.partitioned import PartitionedTable
from locuslake.streaming.runner import Schedule


@dataclass(frozen=True)
class Monitor:
    """A streaming aggregation whose rows are identified by the `key` columns.

    Each micro-batch writes only its updated rows to its own `slot` partition, and reads return the
    latest row per key. Periodically, a batch writes a full snapshot instead. Slots are reused after
    two snapshot intervals, so the table doesn't grow with the number of batches.
    """

    summary: DataFrame
    key: Sequence[str]
    state_partitions: int = 4
    snapshot_every: int = 50

    def start(self, output_path: str, schedule: Schedule) -> StreamingQuery:
        table = self._table(output_path)

        def write_batch(updates_df: DataFrame, batch_id: int) -> None:
            rows = updates_df.withColumn("batch", F.lit(batch_id).cast("bigint"))
            if batch_id > 0 and batch_id % self.snapshot_every == 0:
                rows = self._newest(rows.unionByName(table.read().drop("slot")))
            slot = batch_id % (2 * self.snapshot_every)
            table.replace_partitions(rows.withColumn("slot", F.lit(slot)))

        # Every batch commits every state store partition, so use few partitions for small state.
        shuffle_conf = {"spark.sql.shuffle.partitions": str(self.state_partitions)}
        with overridden(self.summary.sparkSession, shuffle_conf):
            return schedule.start(
                self.summary.writeStream.outputMode("update").foreachBatch(write_batch)
            )

    def current(self, output_path: str) -> DataFrame:
        return self._newest(self._table(output_path).read()).drop("batch")

    def _newest(self, rows: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*self.summary.columns, "batch"), "batch").alias(
            "newest"
        )
        return rows.groupBy(*self.key).agg(latest).select("newest.*")

    def _table(self, output_path: str) -> PartitionedTable:
        types = dict(self.summary.dtypes) | {"batch": "bigint", "slot": "int"}
        return PartitionedTable(self.summary.sparkSession, output_path, types, ["slot"])


def best_hits(trait_rows: DataFrame) -> Monitor:
    """Track row counts, hit counts and the strongest association per trait file and chromosome."""
    best_hit = F.min(F.struct(-F.col("mlogp"), "pos", "snp"))
    summary = (
        filter_site_rows(harmonize_trait_rows(trait_rows))
        .groupBy("src", "chr")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_significant()).alias("n_hits"),
            F.max("mlogp").alias("best_mlogp"),
            best_hit["pos"].alias("best_pos"),
            best_hit["snp"].alias("best_snp"),
        )
    )
    return Monitor(summary, ["src", "chr"])


def download_health(downloads: DataFrame) -> Monitor:
    """Track download attempts, failures and bytes fetched per UTC hour and file kind."""
    body_bytes = F.when(is_http_ok(), F.octet_length("payload"))
    summary = (
        downloads.groupBy(F.window("fetched_at", "1 hour").alias("hour"), "file_kind")
        .agg(
            F.count("*").alias("n_attempts"),
            F.count_if(~is_http_ok()).alias("n_failed"),
            F.coalesce(F.sum(body_bytes), F.lit(0)).alias("bytes_fetched"),
        )
        .select(F.col("hour.start").alias("hour_start"), "*")
        .drop("hour")
    )
    return Monitor(summary, ["hour_start", "file_kind"])


def study_progress(objects: DataFrame, prefix: str) -> Monitor:
    """Track the stored chromosome count and start and completion times per study in a keyed lake.

    Chromosomes are tracked in a bitmask, so duplicate object notifications are counted once.
    """
    n_stored = F.bit_count(F.bit_or(F.expr("shiftleft(1, chr)"))).cast("bigint")
    summary = (
        classify_objects(objects, prefix)
        .filter(F.col("chr").isin(*CHROMOSOMES))
        .groupBy(*STUDY_KEY)
        .agg(
            n_stored.alias("n_stored"),
            F.min("modified_at").alias("started_at"),
            F.when(n_stored == len(CHROMOSOMES), F.max("modified_at")).alias(
                "completed_at"
            ),
        )
    )
    return Monitor(summary, STUDY_KEY)
