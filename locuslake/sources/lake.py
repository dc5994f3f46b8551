"""The data lake, which stores the studies from all publishers under a single root.

Jobs write two partitioned tables:

    {root}/flat/dataset={d}/study={s}/part-*.parquet
    {root}/split/dataset={d}/chr={n}/study={s}/part-*.parquet

The same root may also contain legacy keyed objects, one named object per study or partition:

    {root}/{d}/{s}.parquet
    {root}/{d}/chr{n}/{s}.parquet

Keyed objects are treated like any other stored data, but are read-only. If a partition exists in
both forms, the table's copy is newer and takes precedence. A dataset can use a custom folder in
place of `{d}`, in which case both of its tables are also stored in that folder.

Jobs never delete a stored file. Instead, small metadata tables in `{root}/_records` track which
flat files have been moved into partitions and which damaged files are void (soft-deleted).
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from locuslake import storage
from locuslake.schema import FLAT, PARTITION_KEY, SPLIT, STANDARD_TYPES, STUDY_KEY
from locuslake.sources.lake_files import (
    FILE_IDENTITY,
    LAKE_COLUMNS,
    Folder,
    list_files,
    decode_partition_value,
    read_files,
)
from locuslake.sources.partitioned import PartitionedTable
from locuslake.workspace import broadcast_if_small, freeze, make_unique_path, save_table

FLAT_TYPES = {"dataset": "string", "study": "string", **STANDARD_TYPES}
SPLIT_TYPES = {**FLAT_TYPES, "file_name": "string"}
SPLIT_PARTITION_COLUMNS = ("dataset", "chr", "study")
RECORDS_DIR = "_records"

_MOVED, _VOID = "moved", "void"


def restore_empty_names(df: DataFrame) -> DataFrame:
    """Restore empty study keys, which partition paths read back as null. Keys are never null."""
    return df.fillna("", subset=list(STUDY_KEY))


def prefer_split(flat_df: DataFrame, split_df: DataFrame) -> DataFrame:
    """Union both layouts, using flat rows only for partitions that have no split rows."""
    split_keys = broadcast_if_small(split_df.select(*PARTITION_KEY).distinct())
    return split_df.unionByName(flat_df.join(split_keys, list(PARTITION_KEY), "anti"))


def filter_active_files(files: DataFrame) -> DataFrame:
    """Filter out keyed objects that are superseded by table files."""
    preferred_is_keyed = F.min("is_keyed").over(
        Window.partitionBy(*PARTITION_KEY, "layout")
    )
    flagged_files = files.withColumn(
        "in_force", F.col("is_keyed") == preferred_is_keyed
    )
    return flagged_files.filter("in_force").drop("in_force")


class Lake:
    """Reads and writes the lake. Each dataset supports one writer and any number of readers.

    `folders` maps datasets to custom folders, given as paths relative to the root.
    """

    read_files = staticmethod(read_files)

    def __init__(
        self, spark: SparkSession, root: str, folders: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.root = storage.qualify_path(spark, root)
        self.folders = {
            dataset: folder.strip("/") for dataset, folder in (folders or {}).items()
        }
        if len(set(self.folders.values()) - {""}) < len(self.folders):
            raise ValueError("each dataset needs a folder of its own")

    def table(self, layout: str, dataset: str | None = None) -> PartitionedTable:
        """Return the table that stores a dataset in the given layout."""
        base_path = (
            f"{self.root}/{self.folders[dataset]}"
            if dataset in self.folders
            else self.root
        )
        if layout == FLAT:
            return PartitionedTable(
                self.spark, f"{base_path}/flat", FLAT_TYPES, STUDY_KEY, ("chr", "pos")
            )
        return PartitionedTable(
            self.spark,
            f"{base_path}/split",
            SPLIT_TYPES,
            SPLIT_PARTITION_COLUMNS,
            ("pos",),
        )

    def write(self, layout: str, df: DataFrame, datasets: Sequence[str]) -> None:
        """Overwrite the studies or partitions present in `df` for the given datasets."""
        shared_group = [dataset for dataset in datasets if dataset not in self.folders]
        custom_groups = [[dataset] for dataset in datasets if dataset in self.folders]
        for group in filter(None, [shared_group, *custom_groups]):
            group_df = df.filter(F.col("dataset").isin(group))
            self.table(layout, group[0]).replace_partitions(group_df)

    def listing(
        self,
        datasets: Sequence[str] | None = None,
        layouts: Sequence[str] = (FLAT, SPLIT),
        chromosome: int | None = None,
    ) -> DataFrame:
        """List files like `inventory`, but include empty files and superseded keyed objects."""
        files = list_files(self.spark, self._folders(datasets, layouts), chromosome)
        void_files = self.recorded(_VOID)
        return (
            files
            if void_files is None
            else files.join(void_files, FILE_IDENTITY, "anti")
        )

    def inventory(
        self,
        datasets: Sequence[str] | None = None,
        layouts: Sequence[str] = (FLAT, SPLIT),
        chromosome: int | None = None,
    ) -> DataFrame:
        """List the active data files with their `dataset`, `study`, `layout`, `chr`, `path` and size.

        The lake is listed each time the result is evaluated, without opening any files.
        Uncommitted, empty, void and unrecognized files are excluded.
        """
        return filter_active_files(
            self.listing(datasets, layouts, chromosome).filter("size_bytes > 0")
        )

    def rows(
        self,
        layout: str,
        datasets: Sequence[str] | None = None,
        chromosome: int | None = None,
    ) -> DataFrame:
        """Read one layout without listing the folders of other datasets or chromosomes."""
        chr_filter = F.lit(True) if chromosome is None else F.col("chr") == chromosome

        def read_from_inventory(condition: str) -> DataFrame:
            files = self.inventory(datasets, [layout], chromosome).filter(condition)
            return read_files(files, chr_filter=chr_filter).drop("path")

        if layout == SPLIT and self.recorded(_VOID) is not None:
            return read_from_inventory("true")
        folders = self._folders(datasets, [layout])
        patterns = {None: []}
        chr_suffix = (
            f"/chr={chromosome}" if layout == SPLIT and chromosome is not None else ""
        )
        for dataset, _, _, path in (
            folder for folder in folders if not folder.is_keyed
        ):
            dataset_pattern = storage.literal_pattern(path.rpartition("/")[2])
            table_key = dataset if dataset in self.folders else None
            patterns.setdefault(table_key, []).append(dataset_pattern + chr_suffix)
        dfs = [
            self._table_rows(layout, *item).filter(chr_filter)
            for item in patterns.items()
        ]
        if any(folder.is_keyed for folder in folders):
            dfs.append(read_from_inventory("is_keyed"))
        return reduce(DataFrame.union, dfs)

    def partition_rows(self, partitions: DataFrame) -> DataFrame:
        """Read the given partitions of the split table, listing only their folders."""
        table_folders = {None: []}
        for dataset, study, chromosome in partitions.select(*PARTITION_KEY).collect():
            table_key = dataset if dataset in self.folders else None
            folder = self.table(SPLIT).folder_of(dataset, chromosome, study)
            table_folders.setdefault(table_key, []).append(folder)
        dfs = (
            self.table(SPLIT, key).read_folders(paths)
            for key, paths in table_folders.items()
        )
        return restore_empty_names(reduce(DataFrame.union, dfs))

    def all_rows(self, datasets: Sequence[str] | None = None) -> DataFrame:
        """Read all stored rows. A study stored in both layouts appears twice."""
        return self.rows(FLAT, datasets).unionByName(self.rows(SPLIT, datasets))

    def associations(
        self, datasets: Sequence[str] | None = None, chromosome: int | None = None
    ) -> DataFrame:
        """Read each chromosome of each study once, preferring its partition over the flat file.

        Flat files that have been moved contribute only their rows with a null chromosome.
        """
        split_df = self.rows(SPLIT, datasets, chromosome)
        if self.recorded(_MOVED) is None:
            return prefer_split(self.rows(FLAT, datasets, chromosome), split_df)
        files = freeze(self.with_moves(self.inventory(datasets, [FLAT])))
        chr_filter = None if chromosome is None else F.col("chr") == chromosome
        flat_df = read_files(files.filter("NOT was_moved"), chr_filter=chr_filter)
        if chromosome is None:
            null_chr_df = read_files(
                files.filter("was_moved"), chr_filter=F.col("chr").isNull()
            )
            flat_df = flat_df.union(null_chr_df)
        return prefer_split(flat_df.drop("path"), split_df)

    def with_moves(self, files: DataFrame) -> DataFrame:
        """Add `was_moved`, which is true if all of the study's flat files are recorded as moved."""
        if (moved_files := self.recorded(_MOVED)) is None:
            return files.withColumn("was_moved", F.lit(False))
        moved_flags = moved_files.distinct().withColumn("was_moved", F.lit(True))
        is_split_or_moved = (F.col("layout") != FLAT) | F.col("was_moved").isNotNull()
        all_moved = F.every(is_split_or_moved).over(Window.partitionBy(*STUDY_KEY))
        return files.join(moved_flags, FILE_IDENTITY, "left").withColumn(
            "was_moved", all_moved
        )

    def mark_moved(self, files: DataFrame) -> None:
        """Record the given flat files as moved. Later versions of a file are not affected."""
        self.record(_MOVED, files.select(FILE_IDENTITY))

    def mark_void(self, files: DataFrame) -> None:
        """Soft-delete the given files. Later versions of a file are not affected."""
        self.record(_VOID, files.select(FILE_IDENTITY))

    def records_folder(self, kind: str) -> str:
        return f"{self.root}/{RECORDS_DIR}/{kind}"

    def record(self, kind: str, df: DataFrame) -> DataFrame:
        """Atomically append `df` to the metadata table for `kind`."""
        return save_table(
            df, make_unique_path(self.spark, "part", self.records_folder(kind))
        )

    def recorded(self, kind: str) -> DataFrame | None:
        paths = storage.list_committed_tables(self.spark, self.records_folder(kind))
        return self.spark.read.parquet(*paths) if paths else None

    def _folders(
        self, datasets: Sequence[str] | None, layouts: Sequence[str]
    ) -> list[Folder]:
        """Return the candidate folders for these datasets, or for all datasets if none are given."""
        reserved = {
            RECORDS_DIR,
            FLAT,
            SPLIT,
            *(folder.split("/")[0] for folder in self.folders.values()),
        }
        keyed_folders = {
            name: name
            for name in storage.list_subfolders(self.root)
            if name not in reserved
        }
        candidates = []
        for layout in layouts:
            for dataset, name in (keyed_folders | self.folders).items():
                candidates.append(Folder(dataset, layout, True, f"{self.root}/{name}"))
            for table_path in sorted(
                {self.table(layout, key).path for key in (None, *self.folders)}
            ):
                for name in storage.list_subfolders(table_path):
                    dataset = decode_partition_value(name.removeprefix("dataset="))
                    if (
                        name.startswith("dataset=")
                        and self.table(layout, dataset).path == table_path
                    ):
                        candidates.append(
                            Folder(dataset, layout, False, f"{table_path}/{name}")
                        )
        return [
            folder
            for folder in candidates
            if not datasets or folder.dataset in datasets
        ]

    def _table_rows(
        self, layout: str, dataset: str | None, patterns: list[str]
    ) -> DataFrame:
        df = replace(self.table(layout, dataset), types=SPLIT_TYPES).read(patterns)
        return (
            restore_empty_names(df)
            .withColumn("layout", F.lit(layout))
            .select(*LAKE_COLUMNS)
        )
