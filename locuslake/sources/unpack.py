"""Unpack gzip files and tar archives into blocks of complete lines.

Spark's built-in readers cannot open tar archives, and a corrupt gzip file either fails the whole
job or is silently truncated. Decompression is therefore streamed in Python, and failures are
reported as rows. Splitting, casting and validating the lines is left to Spark.

For each gzip stream in a file, the output has a row with only the `header`, followed by its text
blocks. The file ends with one trailer row containing either its `line_total` or its `problem`.
The members of a large archive are distributed round-robin across several readers (`stripes`),
each of which emits its own trailer row.
"""

import gzip
import http.client
import io
import itertools
import re
import tarfile
import urllib.error
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from locuslake.sources.formats import FORMATS
from locuslake.sources.origin import Origin

BLOCK_BYTES = 1 << 20
STRIPE_BYTES = 128 << 20
# A block plus the rest of its last line must fit within the 2 GiB limit for a string value.
MAX_LINE_BYTES = (1 << 31) - 2 * BLOCK_BYTES

HTTP_ERROR = "http_error"
UNREADABLE = "unreadable"
NO_MEMBER = "no_member"
READ_ERRORS = (
    OSError,
    EOFError,
    ValueError,
    zlib.error,
    tarfile.TarError,
    http.client.HTTPException,
    pa.ArrowException,
)

Opener = Callable[[Any], BinaryIO]

_ARCHIVE_KINDS = {kind for kind, file_format in FORMATS.items() if file_format.archive}
_LINE_BREAKS = re.compile(rb"(?:\r?\n)+|\r\Z")
_BLOCK_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_kind": pa.string(),
        "member_name": pa.string(),
        "header": pa.string(),
        "lines_before": pa.int64(),
        "text": pa.string(),
        "line_total": pa.int64(),
        "stripes": pa.int32(),
        "problem": pa.string(),
        "detail": pa.string(),
    }
)


class _StrictTarInfo(tarfile.TarInfo):
    """Rejects corrupt member headers, which tarfile would treat as the end of the archive.

    A complete archive ends with two zero-filled blocks, but tarfile only checks the first.
    """

    @classmethod
    def fromtarfile(cls, archive):
        try:
            return super().fromtarfile(archive)
        except tarfile.EOFHeaderError as error:
            if archive.fileobj.read(tarfile.BLOCKSIZE) != bytes(tarfile.BLOCKSIZE):
                raise tarfile.ReadError(
                    "not a whole tar archive: its end is cut off"
                ) from error
            raise
        except tarfile.HeaderError as error:
            raise tarfile.ReadError(f"not a whole tar archive: {error}") from error


def format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def _iter_gzip_members(
    stream: BinaryIO, stripe: int, n_stripes: int
) -> Iterator[tuple[str, BinaryIO]]:
    """Yield the `.gz` members assigned to a stripe.

    A single reader streams the archive. With multiple readers, each seeks past the others' members.
    """
    options = {"tarinfo": _StrictTarInfo, "encoding": "utf-8", "errors": "replace"}
    mode = "r|" if n_stripes == 1 else "r:"
    with tarfile.open(fileobj=stream, mode=mode, bufsize=1 << 16, **options) as archive:
        members = (
            member
            for member in archive
            if member.isfile() and member.name.endswith(".gz")
        )
        for member in itertools.islice(members, stripe, None, n_stripes):
            yield member.name, archive.extractfile(member)


def validate_container(stream: BinaryIO, file_kind: str) -> None:
    """Raise one of `READ_ERRORS` unless `stream` is an intact gzip file or archive of gzip files."""
    is_archive = file_kind in _ARCHIVE_KINDS
    for _, gzip_stream in (
        _iter_gzip_members(stream, 0, 1) if is_archive else [(None, stream)]
    ):
        with gzip.GzipFile(fileobj=gzip_stream, mode="rb") as gzip_file:
            while gzip_file.read(BLOCK_BYTES):
                pass
            if gzip_file.mtime is None:
                raise EOFError("the file is empty")


def _read_rest_of_line(stream: BinaryIO) -> bytes:
    line = stream.readline(MAX_LINE_BYTES)
    if len(line) == MAX_LINE_BYTES:
        raise ValueError(f"no line break within {MAX_LINE_BYTES} bytes")
    return line


def _iter_text_blocks(stream: BinaryIO, block_bytes: int) -> Iterator[tuple[dict, int]]:
    """Yield a gzip stream's header and block rows with their line counts, skipping empty lines."""
    with gzip.GzipFile(fileobj=stream, mode="rb") as gzip_file:
        header = (
            _read_rest_of_line(gzip_file).decode().removesuffix("\n").removesuffix("\r")
        )
        if gzip_file.mtime is None:
            raise EOFError("the file is empty")
        yield {"header": header}, 0
        lines_before = 0
        while block := gzip_file.read(block_bytes) + _read_rest_of_line(gzip_file):
            if b"\r" in block or b"\n\n" in block:
                block = _LINE_BREAKS.sub(b"\n", block)
            if block := block.strip(b"\n"):
                n_lines = block.count(b"\n") + 1
                row = {
                    "header": header,
                    "lines_before": lines_before,
                    "text": block.decode(),
                }
                yield row, n_lines
                lines_before += n_lines


def _iter_file_rows(file: dict, open_file: Opener, block_bytes: int) -> Iterator[dict]:
    line_total, has_member = 0, False
    try:
        with open_file(file["source"]) as stream:
            members = [(None, stream)]
            if file["file_kind"] in _ARCHIVE_KINDS:
                members = _iter_gzip_members(stream, file["stripe"], file["stripes"])
            for member_name, gzip_stream in members:
                has_member = True
                for row, n_lines in _iter_text_blocks(gzip_stream, block_bytes):
                    line_total += n_lines
                    yield row | {"member_name": member_name}
    except READ_ERRORS as error:
        error_type = (
            HTTP_ERROR if isinstance(error, urllib.error.URLError) else UNREADABLE
        )
        yield {"problem": error_type, "detail": format_error(error)}
    else:
        if file["stripe"] == 0 and not has_member:
            yield {"problem": NO_MEMBER, "detail": "the archive holds no .gz file"}
        else:
            yield {"line_total": line_total, "stripes": file["stripes"]}


def _unpack(
    files: DataFrame, source_col: str, open_file: Opener, block_bytes: int
) -> DataFrame:
    def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buffered_size = [], 0
            for file in batch.to_pylist():
                for row in _iter_file_rows(file, open_file, block_bytes):
                    rows.append(
                        row
                        | {"file_id": file["file_id"], "file_kind": file["file_kind"]}
                    )
                    buffered_size += len(row.get("text", "")) + len(
                        row.get("header", "")
                    )
                    if buffered_size >= block_bytes:
                        yield pa.RecordBatch.from_pylist(rows, _BLOCK_SCHEMA)
                        rows, buffered_size = [], 0
            yield pa.RecordBatch.from_pylist(rows, _BLOCK_SCHEMA)

    tasks_df = files.select(
        "file_id", "file_kind", F.col(source_col).alias("source"), "stripe", "stripes"
    )
    return tasks_df.mapInArrow(unpack_batches, from_arrow_schema(_BLOCK_SCHEMA))


def unpack_payloads(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Unpack in-memory files from a DataFrame with `file_id`, `file_kind` and `payload` columns."""
    single_stripe_df = files.withColumns({"stripe": F.lit(0), "stripes": F.lit(1)})
    return _unpack(single_stripe_df, "payload", io.BytesIO, block_bytes)


def source_size(resolver: Origin, src: Column) -> Column:
    """Return each source's size in bytes, or 0 if it is not seekable."""

    @F.arrow_udf("bigint")
    def get_sizes(sources: pa.Array) -> pa.Array:
        return pa.array(map(resolver.seekable_size, sources.to_pylist()), pa.int64())

    return get_sizes.asNondeterministic()(src)


def unpack_sources(
    files: DataFrame, resolver: Origin, readers: int, stripe_bytes: int = STRIPE_BYTES
) -> DataFrame:
    """Fetch and unpack `files` (`file_id`, `file_kind`, `src`), at most `readers` at a time."""
    archive_src = F.when(F.col("file_kind").isin(*_ARCHIVE_KINDS), F.col("src"))
    n_stripes = F.least(
        1 + F.floor(source_size(resolver, archive_src) / stripe_bytes), F.lit(readers)
    )
    striped_df = (
        files.withColumn("stripes", n_stripes.cast("int"))
        .withColumn("stripe", F.explode(F.sequence(F.lit(0), F.col("stripes") - 1)))
        .repartition(readers)
    )
    return _unpack(striped_df, "src", resolver.open, BLOCK_BYTES)
