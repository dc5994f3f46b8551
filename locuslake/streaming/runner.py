"""Helpers for streaming from a landing directory and starting streaming queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from locuslake.schema import to_ddl
from locuslake.sources.formats import ASSAY_FILE, TRAIT_FILE

TRAIT_ROW_SCHEMA = to_ddl({"src": "string", **TRAIT_FILE.types})
ASSAY_ROW_SCHEMA = to_ddl({"src": "string", **ASSAY_FILE.types})
OBJECT_SCHEMA = "object_key string, size_bytes bigint, modified_at timestamp"


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from `folder`, reading at most `max_files` per micro-batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(folder)


@dataclass(frozen=True)
class Schedule:
    """The checkpoint location and trigger interval of a streaming query.

    Without an `interval` (e.g. "1 minute"), the query processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
