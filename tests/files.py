"""Helpers for building publisher source files and data lake objects in tests."""

import gzip
import io
import tarfile
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from locuslake.schema import STANDARD_TYPES
from locuslake.sources.formats import FileFormat

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def gzip_text(
    file_format: FileFormat,
    rows: Iterable[Sequence],
    header: Sequence[str] | None = None,
    line_end: str = "\n",
) -> bytes:
    lines = (
        file_format.separator.join("" if value is None else str(value) for value in row)
        + line_end
        for row in [header or file_format.headers, *rows]
    )
    return gzip.compress("".join(lines).encode())


def make_tar(members: Mapping[str, bytes | None]) -> bytes:
    """Build an in-memory tar archive. Members whose content is None become directories."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name, content in members.items():
            member = tarfile.TarInfo(name)
            member.type = tarfile.DIRTYPE if content is None else tarfile.REGTYPE
            member.size = len(content or b"")
            archive.addfile(member, io.BytesIO(content or b""))
    return buffer.getvalue()


def write_parquet(
    path: Path, types: Mapping[str, str], rows: Iterable[Sequence]
) -> Path:
    schema = pa.schema(
        {name: ARROW_TYPES[sql_type] for name, sql_type in types.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(types, row)) for row in rows], schema), path
    )
    return path


def association_row(
    chromosome: int | None, pos: int, beta: float | None = 0.5
) -> tuple:
    """Build an association row with the ten standard columns."""
    return (f"rs{pos}", chromosome, pos, "A", "C", 0.25, beta, 0.1, 0.01, 2.0)


def trait_line(chromosome: object, pos: object, beta: object = 0.5) -> tuple:
    """Build the trait file line that harmonizes to the corresponding `association_row`."""
    return (chromosome, pos, "C", "A", f"rs{pos}", 0.01, 2.0, beta, 0.1, 0.25)


def protein_line(label: str | None, pos: int, beta: float = 0.5) -> tuple:
    return (label, pos, f"v{pos}", f"rs{pos}", "A", "C", beta, 0.01, 2.0, 0.1)


def assay_line(chromosome: int | None, pos: int, beta: float = 0.5) -> tuple:
    return (chromosome, f"v{pos}", "C", "A", 0.25, beta, 0.1, 2.0)


def write_object(root: Path, key: str, rows: Iterable[Sequence], **types: str) -> Path:
    """Write a Parquet object to a keyed lake. `types` overrides column types or adds columns."""
    return write_parquet(root / key, STANDARD_TYPES | types, rows)


def corrupt_last_row(path: Path, column_index: int = 0) -> None:
    """Corrupt the last row of a Parquet file, leaving the footer and all other rows readable."""
    pq.write_table(pq.ParquetFile(path).read(), path, row_group_size=1)
    footer = pq.read_metadata(path)
    with path.open("r+b") as file:
        file.seek(
            footer.row_group(footer.num_row_groups - 1)
            .column(column_index)
            .data_page_offset
        )
        file.write(b"\xff" * 20)


def snapshot_files(root: Path) -> dict[str, bytes]:
    """Capture the contents of every Parquet file under `root` to detect later changes."""
    return {
        str(path): path.read_bytes()
        for path in root.rglob("*.parquet")
        if path.is_file()
    }
