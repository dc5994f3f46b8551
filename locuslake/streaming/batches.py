"""An append-only streaming sink that writes one directory per micro-batch."""

import uuid
import zlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from locuslake import storage
from locuslake.sources.partitioned import PartitionedTable
from locuslake.streaming.runner import Schedule
from locuslake.workspace import ScratchDirectory


@dataclass(frozen=True)
class BatchTable:
    """An exactly-once table where a batch is visible only after Spark commits its directory."""

    spark: SparkSession
    path: str
    types: Mapping[str, str]
    partition_by: Sequence[str]
    sort_by: Sequence[str] = ()

    def follow(
        self,
        stream_df: DataFrame,
        schedule: Schedule,
        transform: Callable[[DataFrame, ScratchDirectory], DataFrame],
    ) -> StreamingQuery:
        """Transform and append each micro-batch, skipping batches that are already committed."""

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            prefix = f"batch={zlib.crc32(schedule.checkpoint.encode()):08x}-{batch_id}-"
            if not self._finished(prefix):
                target = replace(
                    self._table, path=f"{self.path}/{prefix}{uuid.uuid4().hex}"
                )
                with ScratchDirectory(self.spark) as scratch:
                    target.create(transform(batch_df, scratch))

        return schedule.start(stream_df.writeStream.foreachBatch(append_batch))

    def read(self) -> DataFrame:
        """Read all committed batches, with a `batch` column identifying each row's batch."""
        table = replace(self._table, types={**self.types, "batch": "string"})
        return table.read_paths(self._finished("batch="))

    @property
    def _table(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.path, self.types, self.partition_by, self.sort_by
        )

    def _finished(self, prefix: str) -> list[str]:
        return storage.list_committed_tables(self.spark, self.path, prefix)
