"""In-memory Python reference implementations of the library's payload processing."""

import gzip
import io
import re
import tarfile
import zlib
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq

from locuslake.sources.formats import FORMATS, Field

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DOUBLE_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_MAGNITUDE_BITS = {"int": 31, "bigint": 63}


class ParseResult(NamedTuple):
    """A parsed download. `lines` holds (member name, line number, *fields), or nothing on error."""

    verdict: str
    headers: frozenset[tuple[str, ...]] = frozenset()
    lines: tuple[tuple, ...] = ()


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def _decompress_texts(
    payload: bytes | None, is_archive: bool
) -> list[tuple[str | None, str]]:
    if not payload:
        raise EOFError
    if not is_archive:
        return [(None, gzip.decompress(payload).decode())]
    with tarfile.open(fileobj=io.BytesIO(payload), mode="r:") as tar:
        members = [
            member for member in tar if member.isfile() and member.name.endswith(".gz")
        ]
        return [
            (
                member.name,
                _decompress_texts(tar.extractfile(member).read(), False)[0][1],
            )
            for member in members
        ]


def _parse_value(text: str, field: Field) -> object:
    if field.type == "string":
        return text or None
    if text in ("", "NA"):
        return None
    if field.type == "double" and re.fullmatch(_DOUBLE_PATTERN, text):
        return float(text)
    limit = 2 ** _MAGNITUDE_BITS.get(field.type, 0)
    if re.fullmatch(_INTEGER_PATTERN, text) and -limit <= int(text) < limit:
        return int(text)
    raise ValueError(text)


def parse_download(download: dict) -> ParseResult:
    file_format = FORMATS[download["file_kind"]]
    if download["http_status"] != 200:
        return ParseResult("http_error")
    try:
        texts = _decompress_texts(download["payload"], file_format.archive)
    except (OSError, EOFError, UnicodeError, zlib.error, tarfile.TarError):
        return ParseResult("unreadable")
    if not texts:
        return ParseResult("no_member")
    seen_headers, lines = set(), []
    for member, text in texts:
        header_line, *data_lines = (
            line.removesuffix("\r") for line in text.split("\n")
        )
        header = tuple(header_line.split(file_format.separator))
        seen_headers.add(header)
        numbered = enumerate(filter(None, data_lines), 1)
        lines += [
            (member, number, line.split(file_format.separator))
            for number, line in numbered
        ]
    headers = frozenset(seen_headers)
    if len(headers) > 1 or not set(file_format.headers) <= set(header):
        return ParseResult("bad_header", headers)
    if not file_format.ragged and any(
        len(fields) > len(header) for *_, fields in lines
    ):
        return ParseResult("long_line", headers)

    def parse_fields(fields: list[str]) -> list:
        record = dict(zip(header, fields))
        return [
            _parse_value(record.get(field.header, ""), field)
            for field in file_format.fields
        ]

    try:
        return ParseResult(
            "ok",
            headers,
            tuple((*location, *parse_fields(fields)) for *location, fields in lines),
        )
    except ValueError:
        return ParseResult("bad_number", headers)


def parse_downloads(data_dir: str) -> list[tuple[dict, ParseResult]]:
    downloads = read_table_rows(data_dir, "downloads")
    return [
        (row, parse_download(row)) for row in downloads if row["file_kind"] in FORMATS
    ]


def get_latest_valid_downloads(
    data_dir: str, file_kind: str
) -> list[tuple[dict, ParseResult]]:
    valid = [
        (download, parsed)
        for download, parsed in parse_downloads(data_dir)
        if download["file_kind"] == file_kind and parsed.verdict == "ok"
    ]
    valid.sort(key=lambda pair: (pair[0]["fetched_at"], pair[0]["download_id"]))
    return list(
        {
            download["file_name"]: (download, parsed) for download, parsed in valid
        }.values()
    )


def latest_trait_rows(data_dir: str) -> list[tuple]:
    return [
        (
            file["download_id"],
            snp,
            chrom,
            pos,
            alt,
            ref,
            eaf,
            beta,
            se,
            p,
            mlogp,
            file["file_name"],
        )
        for file, parsed in get_latest_valid_downloads(data_dir, "trait")
        for _, _, chrom, pos, ref, alt, snp, p, mlogp, beta, se, eaf in parsed.lines
        if chrom is not None and (snp or "").startswith("rs")
    ]
