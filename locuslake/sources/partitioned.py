"""A Hive-partitioned (`column=value`) Parquet table with dynamic partition overwrite."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from locuslake import storage
from locuslake.schema import to_ddl
from locuslake.session import overridden
from locuslake.workspace import WRITE_OPTIONS, rebalance

# File creation dominates small writes, so keep AQE from coalescing them into a few tasks.
_WRITE_PARALLELISM_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}
# Spark's placeholder for null or empty partition values, and the characters it escapes in paths.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_DISCOVERY_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_parquet_paths(
    spark: SparkSession, reader: DataFrameReader, patterns: Sequence[str]
) -> DataFrame:
    """Read Parquet from many paths, avoiding Spark's default of one listing task per path."""
    with overridden(
        spark, {_DISCOVERY_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)}
    ):
        return reader.parquet(*patterns)


@dataclass(frozen=True)
class PartitionedTable:
    """A table read with an explicit schema, which preserves partition values such as `0042`."""

    spark: SparkSession
    path: str
    types: Mapping[str, str]
    partition_by: Sequence[str]
    sort_by: Sequence[str] = ()

    def read(self, patterns: Sequence[str] = ("",)) -> DataFrame:
        """Read the folders matching the given glob patterns, without listing any others."""
        root = storage.literal_pattern(self.path)
        return self.read_paths(
            storage.expand_globs(
                self.spark, [f"{root}/{pattern}" for pattern in patterns]
            )
        )

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read folders that are known to exist, given as paths relative to the table root."""
        return self.read_paths(
            [storage.literal_pattern(f"{self.path}/{folder}") for folder in folders]
        )

    def read_paths(self, patterns: Sequence[str]) -> DataFrame:
        if not patterns:
            columns = (
                F.lit(None).cast(dtype).alias(name)
                for name, dtype in self.types.items()
            )
            return self.spark.range(0).select(*columns).limit(0)
        reader = self.spark.read.schema(to_ddl(self.types)).option(
            "basePath", self.path
        )
        return read_parquet_paths(self.spark, reader, patterns).select(*self.types)

    def folder_of(self, *values: object) -> str:
        """Return the relative path that Spark uses for the given partition values."""
        escaped = (
            _PARTITION_ESCAPE_PATTERN.sub(lambda m: f"%{ord(m[0]):02X}", str(value))
            for value in values
        )
        return "/".join(
            f"{name}={value or HIVE_DEFAULT_PARTITION}"
            for name, value in zip(self.partition_by, escaped)
        )

    def create(self, df: DataFrame) -> None:
        """Create the table from `df`, failing if the path already exists."""
        self._write(df, "errorifexists")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving all others unchanged.

        Spark writes to a hidden staging directory and then moves each partition into place. See
        `plans.commits` for the state left by a crash partway through.
        """
        self._write(df, "overwrite")

    def _write(self, df: DataFrame, mode: str) -> None:
        # Rebalancing produces one file for a typical partition and splits oversized ones.
        writer = (
            rebalance(df.select(*self.types), *self.partition_by)
            .sortWithinPartitions(*self.partition_by, *self.sort_by)
            .write.partitionBy(*self.partition_by)
            .options(partitionOverwriteMode="dynamic", **WRITE_OPTIONS)
        )
        with overridden(df.sparkSession, _WRITE_PARALLELISM_SETTINGS):
            writer.parquet(self.path, mode)
