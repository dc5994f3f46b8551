"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locuslake import storage
from locuslake.session import overridden

# Rows in study, file and position tables are at most a few hundred bytes each.
MAX_BROADCAST_ROWS = 500_000
WRITE_OPTIONS = {
    "compression": "zstd",
    # Parquet pages have their own checksums, so skip the many `.crc` sidecar files when
    # writing to a mounted disk. Other file systems aren't affected.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
VERIFY_PAGE_CHECKSUM_KEY = "parquet.page.verify-checksum.enabled"

_SMALL_TASK_BYTES = 16 << 20
_TABLE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Cap the batch size: executors and Python workers retain the buffers of their largest batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# Keys hash unevenly, so use extra buckets to keep the largest near a shuffle partition's size.
_BUCKETS_PER_PARTITION = 4
# Concurrent writers let a task that writes only a few buckets avoid an extra sort.
# Parquet's default buffer sizes for a single file are divided among those writers.
_OPEN_BUCKETS = 16
_BUCKET_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": str(_OPEN_BUCKETS)}
_BUCKET_OPTIONS = {
    "parquet.block.size": (128 << 20) // _OPEN_BUCKETS,
    "parquet.page.size": (1 << 20) // _OPEN_BUCKETS,
    "parquet.dictionary.page.size": (1 << 20) // _OPEN_BUCKETS,
    VERIFY_PAGE_CHECKSUM_KEY: True,
    # Disable globbing: the same path is used for writing and reading, so it can't be escaped.
    "__globPaths__": False,
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="locuslake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_unique_path(
    spark: SparkSession, prefix: str, parent: str | None = None
) -> str:
    """Return a unique path under `parent`, which defaults to the checkpoint directory."""
    parent = storage.qualify_path(spark, parent or get_checkpoint_dir(spark))
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def _save_buckets(frame: DataFrame, path: str, columns: Sequence[str]) -> DataFrame:
    """Write a bucketed table, registering it briefly as bucketing metadata requires the catalog."""
    spark = frame.sparkSession
    table_name = f"locuslake_{uuid.uuid4().hex}"
    n_buckets = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")) * _BUCKETS_PER_PARTITION,
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    writer = frame.write.bucketBy(n_buckets, *columns).options(
        **WRITE_OPTIONS, **_BUCKET_OPTIONS
    )
    with overridden(spark, _TABLE_SETTINGS | _BUCKET_SETTINGS):
        writer.saveAsTable(table_name, "parquet", path=path)
    try:
        return spark.table(table_name)
    finally:
        # The table is external, so dropping it doesn't delete its data files.
        spark.sql(f"DROP TABLE {table_name}")


def save_table(frame: DataFrame, path: str, bucket_by: Sequence[str] = ()) -> DataFrame:
    """Write `frame` as a new Parquet table and read it back. Fail if `path` already exists.

    Upstream shuffle files are cleaned up immediately, since nothing will read them again.
    The result can be grouped by the `bucket_by` columns without a shuffle. Each task writes one
    file per bucket in its input, so bucketing works best on data already clustered by those keys.
    """
    if bucket_by:
        return _save_buckets(frame, path, bucket_by)
    with overridden(frame.sparkSession, _TABLE_SETTINGS):
        frame.write.options(**WRITE_OPTIONS).parquet(path)
    reader = frame.sparkSession.read.schema(frame.schema).option(
        VERIFY_PAGE_CHECKSUM_KEY, True
    )
    return reader.parquet(storage.literal_pattern(path))


def materialize(frame: DataFrame, bucket_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a large result for reuse, with column pruning and accurate size statistics.

    The table is deleted when the application exits. Use `ScratchDirectory` for short-lived tables.
    """
    path = make_unique_path(frame.sparkSession, "table")
    table = save_table(frame, path, bucket_by)
    file_system, hadoop_path = storage.resolve_hadoop_path(frame.sparkSession, path)
    file_system.deleteOnExit(hadoop_path)
    return table


class ScratchDirectory:
    """Context manager for a temporary directory of intermediate tables, deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = make_unique_path(spark, "scratch")

    def table(self, frame: DataFrame) -> DataFrame:
        return save_table(frame, make_unique_path(self._spark, "table", self._folder))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        file_system, hadoop_path = storage.resolve_hadoop_path(
            self._spark, self._folder
        )
        file_system.delete(hadoop_path, True)


@contextmanager
def staged(frame: DataFrame, parent: str | None = None) -> Iterator[DataFrame]:
    """Materialize `frame` in a staging directory that is deleted if the `with` block succeeds.

    On failure, the directory is kept for inspection or recovery.
    """
    staging_dir = make_unique_path(frame.sparkSession, "staged", parent)
    yield save_table(frame, staging_dir)
    file_system, hadoop_path = storage.resolve_hadoop_path(
        frame.sparkSession, staging_dir
    )
    file_system.delete(hadoop_path, True)


def freeze(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a control table so that later writes to its inputs can't change it."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def _hint_broadcast_if_small(
    frame: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a checkpointed DataFrame and add a broadcast hint if it has at most `max_rows` rows."""
    return F.broadcast(frame) if frame.count() <= max_rows else frame


def broadcast_if_small(
    frame: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Checkpoint a join input and broadcast it if it has at most `max_rows` rows.

    The optimizer can't tell that an aggregate of a large table is small, and by the time adaptive
    query execution (AQE) detects it, the other side of the join has already been shuffled.
    """
    return _hint_broadcast_if_small(freeze(frame), max_rows)


def rebalance(frame: DataFrame, *columns: str) -> DataFrame:
    """Repartition by `columns`, also splitting skewed partitions if AQE is enabled."""
    if frame.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return frame.hint("rebalance", *columns)
    return frame.repartition(*columns)


def repartition_if_small(frame: DataFrame) -> DataFrame:
    """Repartition input from a few small files across all cores before expensive per-row work."""
    spark = frame.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    files = frame.inputFiles()
    if not 0 < len(files) <= n_cores // 2:
        return frame
    total_bytes = sum(storage.get_file_size(spark, unquote(file)) for file in files)
    return (
        frame.repartition(n_cores)
        if total_bytes <= n_cores * _SMALL_TASK_BYTES
        else frame
    )
