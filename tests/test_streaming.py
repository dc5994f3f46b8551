"""Test streaming queries with incremental input, replaying a micro-batch to simulate recovery."""

import re
from collections.abc import Callable
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from locuslake.queries.deliveries import HARMONIZE_ASSAY_SQL
from locuslake.queries.tables import table
from locuslake.session import overridden
from locuslake.sources.downloads import DOWNLOAD_SCHEMA
from locuslake.sources.partitioned import PartitionedTable
from locuslake.streaming import monitors, runner
from locuslake.streaming.loads import (
    LatestTraitFiles,
    append_assay_rows,
    read_committed_assay_rows,
    harmonize_assay_batch,
)
from tests.brute_force import latest_trait_rows
from tests.compare import assert_matches_sql, assert_rows, to_tuples
from tests.files import snapshot_files


class Feed:
    def __init__(self, spark, data_dir: str, folder: Path, name: str, schema: str):
        self.rows = pq.read_table(f"{data_dir}/{name}.parquet")
        self.landing = folder / "landing"
        self.checkpoint = folder / "checkpoint"
        self.landing.mkdir()
        self.output = str(folder / "output")
        self.schedule = runner.Schedule(str(self.checkpoint))
        self.stream = runner.read_parquet_stream(
            spark, str(self.landing), schema, max_files=1
        )

    def deliver(self, *parts: int, of: int = 3) -> None:
        for part in parts:
            rows = self.rows.take(list(range(part, len(self.rows), of)))
            pq.write_table(rows, self.landing / f"{part}.parquet")

    def run_with_replay(
        self, start_query: Callable[[runner.Schedule], StreamingQuery]
    ) -> None:
        self.deliver(2, 1)
        start_query(self.schedule).awaitTermination()
        for commit_file in (self.checkpoint / "commits").glob("*1*"):
            commit_file.unlink()
        self.deliver(0)
        query = start_query(self.schedule)
        query.awaitTermination()
        assert [progress.batchId for progress in query.recentProgress] == [1, 2]


def test_assay_rows_are_appended_exactly_once(spark, odd_dir, tmp_path):
    feed = Feed(spark, odd_dir, tmp_path, "assay_rows", runner.ASSAY_ROW_SCHEMA)
    mapping_df = table(spark, odd_dir, "build_mapping")
    feed.run_with_replay(
        lambda schedule: append_assay_rows(
            feed.stream, mapping_df, feed.output, schedule
        )
    )
    expected_sql = f"FROM ({HARMONIZE_ASSAY_SQL}) WHERE chr IS NOT NULL"
    assert_matches_sql(
        read_committed_assay_rows(spark, feed.output), expected_sql, odd_dir
    )


def test_keeps_only_latest_valid_version_of_each_file(spark, odd_dir, tmp_path):
    feed = Feed(spark, odd_dir, tmp_path, "downloads", DOWNLOAD_SCHEMA)
    sink = LatestTraitFiles(spark, feed.output)
    feed.run_with_replay(lambda schedule: sink.follow(feed.stream, schedule))
    assert_rows(sink.rows(), latest_trait_rows(odd_dir))
    assert not list(feed.checkpoint.rglob("*.parquet"))


def test_recovers_from_partial_write_without_data_loss(
    spark, sample_dir, tmp_path, monkeypatch
):
    feed = Feed(spark, sample_dir, tmp_path, "downloads", DOWNLOAD_SCHEMA)
    sink = LatestTraitFiles(spark, feed.output)
    feed.deliver(0)
    sink.follow(feed.stream, feed.schedule).awaitTermination()
    first_batch_files = snapshot_files(Path(feed.output))
    original_create = PartitionedTable.create

    def fail_after_partial_write(self, rows):
        original_create(self, rows.filter("is_marker OR chr < 5"))
        Path(self.path, "_SUCCESS").unlink()
        raise InterruptedError

    feed.deliver(1, 2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PartitionedTable, "create", fail_after_partial_write)
        sink.follow(feed.stream, feed.schedule).awaitTermination()
    sink.follow(feed.stream, feed.schedule).awaitTermination()
    assert_rows(sink.rows(), latest_trait_rows(sample_dir))
    assert first_batch_files.items() < snapshot_files(Path(feed.output)).items()


def test_small_assay_batch_does_not_shuffle_full_mapping(spark, odd_dir, capsys):
    batch_df, mapping_df = (
        table(spark, odd_dir, name) for name in ("assay_rows", "build_mapping")
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        harmonize_assay_batch(batch_df, mapping_df).explain()
    last_shuffle = capsys.readouterr().out.rpartition("Exchange hashpartitioning")[2]
    assert re.search(
        "BroadcastHashJoin.*LeftSemi.*FileScan.*rsid", last_shuffle, re.DOTALL
    )


@pytest.mark.parametrize(
    ("name", "schema", "summarize"),
    [
        ("trait_rows", runner.TRAIT_ROW_SCHEMA, monitors.best_hits),
        ("downloads", DOWNLOAD_SCHEMA, monitors.download_health),
        (
            "lake_objects",
            runner.OBJECT_SCHEMA,
            lambda df: monitors.study_progress(df, "lake"),
        ),
    ],
    ids=["best hits", "download health", "study progress"],
)
def test_streaming_monitor_matches_batch_result(
    spark, odd_dir, tmp_path, name, schema, summarize
):
    feed = Feed(spark, odd_dir, tmp_path, name, schema)
    monitor = summarize(feed.stream)
    feed.run_with_replay(lambda schedule: monitor.start(feed.output, schedule))
    expected = to_tuples(summarize(table(spark, odd_dir, name)).summary)
    assert_rows(monitor.current(feed.output), expected)


def test_monitor_reuses_slot_partitions_without_data_loss(spark, sample_dir, tmp_path):
    feed = Feed(spark, sample_dir, tmp_path, "downloads", DOWNLOAD_SCHEMA)
    monitor = replace(monitors.download_health(feed.stream), snapshot_every=2)
    feed.deliver(*range(8), of=8)
    monitor.start(feed.output, feed.schedule).awaitTermination()
    expected = to_tuples(
        monitors.download_health(table(spark, sample_dir, "downloads")).summary
    )
    assert_rows(monitor.current(feed.output), expected)
    assert len(list(Path(feed.output).glob("slot=*"))) == 4


def test_study_progress_counts_duplicate_objects_once(spark, odd_dir):
    objects_df = table(spark, odd_dir, "lake_objects")
    progress_df = monitors.study_progress(objects_df.union(objects_df), "lake").summary
    assert_rows(
        progress_df.selectExpr("study", "n_stored", "completed_at IS NOT NULL"),
        [("p1", 23, True), ("0042", 23, True), ("a2.parquet", 22, False)],
    )
