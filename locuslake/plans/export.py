"""Export each study as one gzip TSV file in genomic order, for tools that can't read the lake.

Nulls are written as `NA`. In strings, `%`, tab, line feed and carriage return are percent-encoded,
as is the first letter of the literal string `NA`. Doubles are written at full precision.

Sorting, serialization and compression are distributed regardless of study size. A gzip file can
contain multiple members, so the single task that writes a study only has to concatenate them.
"""

import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from locuslake import storage
from locuslake.plans.commits import require_no_pending_commits
from locuslake.schema import (
    REPORTED_VARIANT_KEY,
    STANDARD_COLUMNS,
    STANDARD_TYPES,
    STUDY_KEY,
)
from locuslake.sources.lake import Lake
from locuslake.sources.origin import Origin
from locuslake.sources.unpack import unpack_sources
from locuslake.workspace import (
    ScratchDirectory,
    _hint_broadcast_if_small,
    rebalance,
    save_table,
)

INDEX = "index"
LINE_ORDER = (*REPORTED_VARIANT_KEY, "snp", "eaf", "beta", "se", "pval", "mlogp")

_MISSING, _SAYS_MISSING = "NA", "%4EA"
_ESCAPES = {"%": "%25", "\t": "%09", "\n": "%0A", "\r": "%0D"}
_GZIP_MEMBER_SCHEMA = "dataset string, study string, n_rows bigint, member binary"
_FILE_INDEX_SCHEMA = "dataset string, study string, file string, n_rows bigint"


def _serialize_field(name: str) -> Column:
    text = F.col(name).cast("string")
    if STANDARD_TYPES[name] == "string":
        for raw, escaped in _ESCAPES.items():
            text = F.replace(text, F.lit(raw), F.lit(escaped))
        text = F.when(F.col(name) == _MISSING, _SAYS_MISSING).otherwise(text)
    return F.coalesce(text, F.lit(_MISSING))


def _parse_field(field: Column, name: str) -> Column:
    text = F.nullif(field, F.lit(_MISSING))
    if STANDARD_TYPES[name] == "string":
        for raw, escaped in [(_MISSING, _SAYS_MISSING), *reversed(_ESCAPES.items())]:
            text = F.replace(text, F.lit(escaped), F.lit(raw))
    return text.cast(STANDARD_TYPES[name]).alias(name)


def _compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        study_groups = pa.table(batch).group_by(list(STUDY_KEY), use_threads=False)
        for group in study_groups.aggregate([("line", "list")]).to_pylist():
            lines = group.pop("line_list")
            member = gzip.compress(b"".join(lines), 6, mtime=0)
            yield pa.RecordBatch.from_pylist(
                [group | {"n_rows": len(lines), "member": member}]
            )


def _file_name(dataset: str, study: str) -> str:
    """Build a readable file name with a hash suffix so truncated or similar names don't collide."""
    digest = hashlib.sha256(repr((dataset, study)).encode()).hexdigest()[:16]
    return quote(f"{dataset}-{study}", safe="")[:160] + f"-{digest}.tsv.gz"


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = storage.resolve_arrow_path(folder)
    file_system.create_dir(root)
    header = gzip.compress(("\t".join(STANDARD_COLUMNS) + "\n").encode(), mtime=0)
    members = (row for batch in batches for row in batch.to_pylist())
    for study_key, study_members in groupby(members, itemgetter(*STUDY_KEY)):
        temp_path = f"{root}/.partial-{uuid.uuid4().hex}"
        n_rows = 0
        with file_system.open_output_stream(temp_path, compression=None) as sink:
            sink.write(header)
            for row in study_members:
                sink.write(row["member"])
                n_rows += row["n_rows"]
        entry = dict(zip(STUDY_KEY, study_key)) | {
            "file": _file_name(*study_key),
            "n_rows": n_rows,
        }
        file_system.move(temp_path, f"{root}/{entry['file']}")
        yield pa.RecordBatch.from_pylist([entry])


def export_studies(
    lake: Lake, folder: str, datasets: Sequence[str] | None = None
) -> DataFrame:
    """Write one file per study, then an index of study, `file`, `n_rows` and `rows_left_out`.

    Rows with a null chromosome are dropped, and a study with no remaining rows gets no file. Only
    files listed in the index count as exported. Raises `FileExistsError` if `folder` already has
    an index.
    """
    spark = lake.spark
    folder = storage.qualify_path(spark, folder)
    if storage.list_committed_tables(spark, f"{folder}/{INDEX}"):
        raise FileExistsError(f"{folder} already holds a finished export")
    require_no_pending_commits(lake, datasets)
    associations_df = lake.associations(datasets)
    # Use the input partition ID as the last sort key to avoid skew from heavily duplicated rows.
    sort_cols = [*STUDY_KEY, *map(F.asc_nulls_last, LINE_ORDER), "origin"]
    line = F.concat(
        F.concat_ws("\t", *map(_serialize_field, STANDARD_COLUMNS)), F.lit("\n")
    )
    with ScratchDirectory(spark) as scratch:
        members_df = scratch.table(
            associations_df.filter(F.col("chr").isNotNull())
            .withColumn("origin", F.spark_partition_id())
            .orderBy(*sort_cols)
            .select(*STUDY_KEY, line.cast("binary").alias("line"))
            .mapInArrow(_compress, _GZIP_MEMBER_SCHEMA)
            .withColumn("place", F.monotonically_increasing_id())
        )
        sorted_df = members_df.repartition(*STUDY_KEY).sortWithinPartitions(
            *STUDY_KEY, "place"
        )
        files_df = scratch.table(
            sorted_df.mapInArrow(
                partial(_write_files, folder=folder), _FILE_INDEX_SCHEMA
            )
        )
        dropped_by_study = associations_df.filter(F.col("chr").isNull()).groupBy(
            *STUDY_KEY
        )
        index_df = files_df.join(
            dropped_by_study.agg(F.count("*").alias("rows_left_out")),
            list(STUDY_KEY),
            "full",
        )
        return save_table(index_df.fillna(0), f"{folder}/{INDEX}/{uuid.uuid4().hex}")


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows of an export, each with its `line_no`. A corrupt file fails the read."""
    folder = storage.qualify_path(spark, folder)
    if not (index_paths := storage.list_committed_tables(spark, f"{folder}/{INDEX}")):
        raise FileNotFoundError(f"{folder} holds no finished export")
    files_df = spark.read.parquet(index_paths[0]).filter(F.col("file").isNotNull())
    files_df = files_df.withColumns(
        {
            "file_id": F.xxhash64("file"),
            "file_kind": F.lit("export"),
            "src": F.concat(F.lit(f"{folder}/"), "file"),
        }
    )
    blocks_df = unpack_sources(files_df, Origin(), max(1, files_df.count()))
    read_error = F.raise_error(F.col("detail"))
    text = F.when(F.col("problem").isNull(), F.col("text")).otherwise(read_error)
    return (
        rebalance(blocks_df, "file_id", "lines_before")
        .select(
            "file_id",
            "lines_before",
            F.posexplode(F.split(text, "\n")).alias("place", "line"),
        )
        .withColumn("fields", F.split("line", "\t"))
        .join(
            _hint_broadcast_if_small(files_df.select("file_id", *STUDY_KEY)), "file_id"
        )
        .select(
            *STUDY_KEY,
            (F.col("lines_before") + F.col("place") + 1).alias("line_no"),
            *(
                _parse_field(F.col("fields")[i], name)
                for i, name in enumerate(STANDARD_COLUMNS)
            ),
        )
    )
