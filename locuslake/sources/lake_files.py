"""List and read a lake's data files, including those with names that Spark does not support.

Spark's file listing skips names that start with `_` or `.` and fails on colons, but study names
are arbitrary. Tasks therefore use Arrow to list the folders and to read the few files that Spark's
reader would reject.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from locuslake import storage
from locuslake.schema import FLAT, SPLIT, STANDARD_TYPES, STUDY_KEY, to_ddl
from locuslake.sources.partitioned import HIVE_DEFAULT_PARTITION, read_parquet_paths
from locuslake.workspace import MAX_BROADCAST_ROWS, VERIFY_PAGE_CHECKSUM_KEY

LAKE_COLUMNS = (*STUDY_KEY, "layout", *STANDARD_TYPES, "file_name")
# Uniquely identifies a file and distinguishes it from earlier versions with the same name.
FILE_IDENTITY = ["dataset", "layout", "name", "size_bytes", "modified_ns"]

# Keyed objects store `chr` in 32 or 64 bits; the Parquet reader can widen types but not narrow them.
_CONTENT_SCHEMA = to_ddl({**STANDARD_TYPES, "chr": "bigint", "file_name": "string"})
_FILE_LISTING_SCHEMA = pa.schema(
    {
        "layout": pa.string(),
        "dataset": pa.string(),
        "study": pa.string(),
        "chr": pa.int32(),
        "is_keyed": pa.bool_(),
        "name": pa.string(),
        "path": pa.string(),
        "uri": pa.string(),
        "size_bytes": pa.int64(),
        "modified_ns": pa.int64(),
    }
)
_INTEGER_PATTERN = "(0|-?[1-9][0-9]{0,9})"
_KEYED_FOLDER = re.compile(f"chr{_INTEGER_PATTERN}")
_TABLE_FOLDER = re.compile(f"chr=(?:{_INTEGER_PATTERN}|.+)")
_KEYED_FILE_PATTERN = re.compile(r"([^/]*)\.parquet")
_TABLE_FILE_PATTERN = re.compile(r"study=([^/]+)/[^/._][^/]*\.parquet")
_SPARK_UNSUPPORTED_PATH_PATTERN = re.compile(
    r":|(?:\A|/)[._][^/]*\Z|[^\S ]|[\x00-\x1f\x7f-\x9f]"
)
_URI_UNSAFE_PATTERN = re.compile(r'[ "#%<>?\[\\\]^`{|}]')
_MAX_LISTING_TASKS = 24
_ARROW_TASK_BYTES = 128 << 20


class Folder(NamedTuple):
    """The location of a dataset's files for one layout, as keyed objects or in a table."""

    dataset: str
    layout: str
    is_keyed: bool
    path: str


def decode_partition_value(escaped: str) -> str:
    return "" if escaped == HIVE_DEFAULT_PARTITION else unquote(escaped)


def _iter_partition_dirs(
    folder: Folder, chromosome: int | None
) -> Iterator[tuple[int | None, str]]:
    """Yield the chromosome and name (with trailing slash) of each subfolder to list."""
    if folder.layout == FLAT:
        yield None, ""
    elif chromosome is not None:
        yield chromosome, (
            f"chr{chromosome}/" if folder.is_keyed else f"chr={chromosome}/"
        )
    else:
        pattern = _KEYED_FOLDER if folder.is_keyed else _TABLE_FOLDER
        for match in filter(
            None, map(pattern.fullmatch, storage.list_subfolders(folder.path))
        ):
            if not match[1] or -(1 << 31) <= int(match[1]) < 1 << 31:
                yield match[1] and int(match[1]), f"{match[0]}/"


def _iter_data_files(
    folder: Folder, uri: str, chromosome: int | None, subfolder: str
) -> Iterator[dict]:
    file_system, base_path = storage.resolve_arrow_path(folder.path)
    pattern = _KEYED_FILE_PATTERN if folder.is_keyed else _TABLE_FILE_PATTERN
    dir_path = f"{base_path}/{subfolder}".rstrip("/")
    for file in file_system.get_file_info(
        fs.FileSelector(dir_path, True, not folder.is_keyed)
    ):
        if file.is_file and (
            match := pattern.fullmatch(file.path[len(dir_path) + 1 :])
        ):
            name = subfolder + match[0]
            encoded_name = _URI_UNSAFE_PATTERN.sub(lambda m: quote(m[0]), name)
            yield folder._asdict() | {
                "study": (
                    match[1] if folder.is_keyed else decode_partition_value(match[1])
                ),
                "chr": chromosome,
                "name": name,
                "path": f"{folder.path}/{name}",
                "uri": (
                    None
                    if _SPARK_UNSUPPORTED_PATH_PATTERN.search(name)
                    else f"{uri}/{encoded_name}"
                ),
                "size_bytes": file.size,
                "modified_ns": file.mtime_ns or 0,
            }


def list_files(
    spark: SparkSession, folders: Sequence[Folder], chromosome: int | None = None
) -> DataFrame:
    """List the data files in `folders`, in parallel by chromosome and without opening them.

    `name` is the path relative to the folder. `uri` is the file path as reported by Spark's reader,
    or null if Spark cannot read that path.
    """
    n_tasks = min(spark.sparkContext.defaultParallelism, _MAX_LISTING_TASKS)
    uris = [storage.to_uri(spark, folder.path) for folder in folders]

    def list_shard_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_ids = {
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        }
        for folder, uri in zip(folders, uris):
            for partition_chr, subfolder in _iter_partition_dirs(folder, chromosome):
                if (partition_chr or 0) % n_tasks in shard_ids:
                    files = list(
                        _iter_data_files(folder, uri, partition_chr, subfolder)
                    )
                    yield pa.RecordBatch.from_pylist(files, _FILE_LISTING_SCHEMA)

    return spark.range(0, n_tasks, 1, n_tasks).mapInArrow(
        list_shard_files, from_arrow_schema(_FILE_LISTING_SCHEMA)
    )


def _read_footer_row_count(location: str) -> int | None:
    """Return the row count from a Parquet footer, or None if the footer cannot be parsed.

    I/O errors propagate because they do not imply that the file is corrupt.
    """
    file_system, path = storage.resolve_arrow_path(location)
    with file_system.open_input_file(path) as source:
        size = source.size()
        # A Parquet file ends with the footer, the footer length and four magic bytes.
        length = int.from_bytes(source.read_at(4, max(0, size - 8)), "little") + 8
        footer = source.read_at(length, size - length) if length <= size else b""
    try:
        return pq.read_metadata(pa.BufferReader(footer)).num_rows
    except (OSError, pa.ArrowInvalid):
        return None


def footer_row_count(path: Column) -> Column:
    """Return the row count from each file's Parquet footer, or null if it has no valid footer."""

    @F.arrow_udf("bigint")
    def read_footers(paths: pa.Array) -> pa.Array:
        return pa.array(map(_read_footer_row_count, paths.to_pylist()), pa.int64())

    return read_footers(path)


def _cast_to_field(batch: pa.RecordBatch, field: pa.Field) -> pa.Array:
    if field.name not in batch.schema.names:
        return pa.nulls(len(batch), field.type)
    column = batch[field.name]
    is_numeric = pa.types.is_integer(column.type) or pa.types.is_floating(column.type)
    if is_numeric == pa.types.is_string(field.type) and column.null_count < len(column):
        raise pa.ArrowTypeError(f"{field.name} is {column.type}")
    return column.cast(field.type)


def _read_with_arrow(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, skip_damage: bool
) -> Iterator[pa.RecordBatch]:
    for task in (task for batch in batches for task in batch.to_pylist()):
        file_system, path = storage.resolve_arrow_path(task["path"])
        try:
            with file_system.open_input_file(path) as source:
                parquet_file = pq.ParquetFile(source, page_checksum_verification=True)
                row_groups = range(
                    task["stripe"], parquet_file.num_row_groups, task["stripes"]
                )
                for data_batch in parquet_file.iter_batches(row_groups=row_groups):
                    columns = {
                        field.name: _cast_to_field(data_batch, field)
                        for field in schema
                    }
                    yield pa.record_batch(
                        columns | {"uri": pa.repeat(task["path"], len(data_batch))}
                    )
        except (
            OSError,
            pa.ArrowInvalid,
            pa.ArrowTypeError,
            pa.ArrowNotImplementedError,
        ):
            if not skip_damage:
                raise


def _read_file_contents(
    spark: SparkSession, listing: pa.Table, skip_damage: bool
) -> DataFrame:
    """Read the listed files, tagging each row with its file's `uri` (or path, if `uri` is null)."""
    needs_arrow = pc.is_null(listing["uri"])
    spark_paths = listing["path"].filter(pc.invert(needs_arrow)).to_pylist()
    reader = spark.read.schema(_CONTENT_SCHEMA).options(
        recursiveFileLookup=True,
        ignoreCorruptFiles=skip_damage,
        **{VERIFY_PAGE_CHECKSUM_KEY: skip_damage},
    )
    content_df = read_parquet_paths(
        spark, reader, list(map(storage.literal_pattern, spark_paths))
    )
    content_df = content_df.withColumn("uri", F.col("_metadata.file_path"))
    if not len(arrow_files := listing.filter(needs_arrow)):
        return content_df
    schema = to_arrow_schema(StructType.fromDDL(_CONTENT_SCHEMA))
    read_batches = partial(_read_with_arrow, schema=schema, skip_damage=skip_damage)
    n_tasks = (
        len(arrow_files)
        + pc.sum(arrow_files["size_bytes"]).as_py() // _ARROW_TASK_BYTES
    )
    return content_df.union(
        spark.createDataFrame(arrow_files.select(["path", "size_bytes"]))
        .withColumn("stripes", F.expr(f"size_bytes div {_ARROW_TASK_BYTES} + 1"))
        .withColumn("stripe", F.explode(F.sequence(F.lit(0), F.col("stripes") - 1)))
        .repartition(n_tasks)
        .mapInArrow(read_batches, f"{_CONTENT_SCHEMA}, uri string")
    )


def read_files(
    files: DataFrame, skip_damage: bool = False, chr_filter: Column | None = None
) -> DataFrame:
    """Read the listed files, such as those in one wave, tagging each row with its `path`.

    File metadata is joined on to avoid parsing the path for every row. `chr_filter` is a predicate
    on `chr` that is pushed down to the scan. With `skip_damage`, the rest of a corrupt file is
    silently skipped, so the caller must validate row counts against `footer_row_count`.
    """
    spark = files.sparkSession
    predicate = F.lit(True) if chr_filter is None else chr_filter

    def scan_files(listing: pa.Table, folder_has_chr: bool) -> DataFrame:
        content_df = _read_file_contents(spark, listing, skip_damage)
        metadata_df = spark.createDataFrame(listing).withColumn(
            "uri", F.coalesce("uri", "path")
        )
        chr_col = F.col("chr").try_cast("int")
        if folder_has_chr:
            # If the file also stores `chr`, the column is still decoded to detect corruption in it.
            metadata_df = metadata_df.where(predicate).withColumnRenamed(
                "chr", "folder_chr"
            )
            chr_col = F.coalesce("folder_chr", chr_col)
        else:
            content_df = content_df.where(predicate)
            metadata_df = metadata_df.drop("chr")
        metadata_df = (
            F.broadcast(metadata_df)
            if len(listing) <= MAX_BROADCAST_ROWS
            else metadata_df
        )
        return (
            content_df.join(metadata_df, "uri")
            .withColumn("chr", chr_col)
            .select(*LAKE_COLUMNS, "path")
        )

    # Spark needs the paths on the driver to plan a scan. This collects only one row per file.
    listing = files.select(_FILE_LISTING_SCHEMA.names).toArrow()
    is_split_table = pc.and_not(pc.equal(listing["layout"], SPLIT), listing["is_keyed"])
    groups = (listing.filter(is_split_table), True), (
        listing.filter(pc.invert(is_split_table)),
        False,
    )
    scans = [
        scan_files(group, folder_has_chr)
        for group, folder_has_chr in groups
        if len(group)
    ]
    return reduce(DataFrame.union, scans or [scan_files(listing, False)])
