"""Write pages to byte-for-byte reproducible WARC 1.1 archives, and read them back.

Records are range-partitioned by page id into shards whose bounds depend only on the data. A task
writes a shard, with each record as a separate gzip member, and rolls over to a new file at the size
limit. Files are written under a temporary name, renamed when complete, and committed by the
manifest, which is written last. Task retries are therefore idempotent: they write the same bytes
under the same names.
"""

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from locuslake import storage
from locuslake.llm import arrays
from locuslake.llm.corpus import join_summary, text_or_empty, valid_text
from locuslake.workspace import ScratchDirectory, save_table

MAX_FILE_BYTES = 1 << 30
SHARD_BYTES = 4 << 30
MIN_SHARDS = 24
MIN_REVISIT_BYTES = 1000
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# Past this count, shards get larger instead. This caps the sample used to compute their bounds.
_MAX_SHARDS = 50_000
_SAMPLES_PER_SHARD = 20
_GZIP_WINDOW = 31
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = pa.schema(
    {
        "file": pa.string(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
_RECORDS = pa.schema(
    {
        "file": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_gzip_record(fields: dict[str, object], block: bytes) -> bytes:
    """Build one gzip-compressed WARC record, omitting header fields whose value is None."""
    digest = _format_digest(hashlib.sha1(block).digest())
    fields = fields | {"WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"".join((b"WARC/1.1\r\n", lines.encode(), b"\r\n", block, b"\r\n\r\n"))
    return zlib.compress(record, wbits=_GZIP_WINDOW)


def _build_warcinfo_record(name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{name}/{date}"),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_record(
        fields, b"software: locuslake\r\nformat: WARC File Format 1.1\r\n"
    )


def _page_record(page: dict, repeat: int, date: str) -> bytes:
    payload, original = page["text"], page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(f"{page['key']}/{repeat}"),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=punctuation) or "about:blank",
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": _format_digest(hashlib.sha1(payload).digest()),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(f"{original['key']}/0"),
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    http_headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_headers += f"Content-Length: {len(payload)}\r\n\r\n"
    return _build_gzip_record(
        fields, http_headers.encode() + (b"" if original else payload)
    )


def _write_shard(
    shard: int, pages: Iterable[dict], folder: str, max_file_bytes: int, date: str
) -> Iterator[tuple]:
    """Write a shard's pages to WARC files and yield a manifest row for each file."""
    file_system, root = storage.resolve_arrow_path(folder)
    records = (
        (page["page_id"], _page_record(page, repeat, date))
        for _, identical_pages in groupby(pages, itemgetter("key"))
        for repeat, page in enumerate(identical_pages)
    )
    pending = next(records, None)
    file_numbers = count()
    while pending:
        name = f"pages-{shard:05}-{next(file_numbers):05}.warc.gz"
        temp_path = f"{root}/.{name}.{uuid.uuid4().hex}.open"
        header = _build_warcinfo_record(name, date)
        first_id = pending[0]
        n_records = 0
        digest = hashlib.sha256(header)
        with file_system.open_output_stream(
            temp_path, None, arrays.BLOCK_BYTES
        ) as sink:
            size = sink.write(header)
            while pending and (
                not n_records or size + len(pending[1]) <= max_file_bytes
            ):
                last_id, member = pending
                digest.update(member)
                size, n_records = size + sink.write(member), n_records + 1
                pending = next(records, None)
        file_system.move(temp_path, f"{root}/{name}")
        yield name, n_records, size, digest.hexdigest(), first_id, last_id


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows)), schema=schema)


def _write(batches: Iterable[pa.RecordBatch], **options) -> Iterator[pa.RecordBatch]:
    pages = (
        page for rows in arrays.iter_text_blocks(batches) for page in rows.to_pylist()
    )
    for shard, shard_pages in groupby(pages, itemgetter("shard")):
        yield _to_record_batch(
            list(_write_shard(shard, shard_pages, **options)), _MANIFEST
        )


def _sort_key(page_id: Column, url: Column, payload: Column) -> Column:
    """Build a string key that sorts by page id, nulls first, and identifies each distinct row."""
    unsigned_hex = F.lpad(F.hex(page_id.bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")
    return F.concat(
        F.coalesce(unsigned_hex, F.lit("-")), F.hex(F.xxhash64(url, payload))
    )


def _compute_range_bounds(
    index: DataFrame, shard_bytes: int, min_shards: int
) -> np.ndarray:
    """Return the boundary keys that split the records into shards of roughly equal byte size.

    Records are sampled deterministically by key hash, weighted by size. Spark's range partitioner
    would draw a different sample on every run.
    """
    weight = F.col("n_bytes") + 512
    total_bytes = index.agg(F.sum(weight)).first()[0] or 0
    n_shards = min(max(total_bytes // shard_bytes + 1, min_shards), _MAX_SHARDS)
    stride = max(1, total_bytes // (n_shards * _SAMPLES_PER_SHARD))
    sample = (
        index.where(F.pmod(F.xxhash64("key"), F.lit(stride)) < weight)
        .select("key", F.greatest(weight, F.lit(stride)).alias("stands_for"))
        .distinct()
        .toArrow()
        .sort_by("key")
    )
    offsets = arrays.lengths_to_offsets(sample["stands_for"].to_numpy())
    shard_starts = arrays.run_starts(offsets[:-1] // (offsets[-1] // n_shards + 1))[1:]
    return np.array(sample["key"].take(shard_starts).to_pylist(), str)


def _find_revisits(
    index: DataFrame, min_bytes: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return the key of each record with a duplicate payload, and the `original` it refers to."""
    candidates = index.where(F.col("n_bytes") >= min_bytes)
    originals = scratch.table(
        candidates.groupBy("content")
        .agg(
            F.max(F.struct("key", "page_id")).alias("original"), F.count("*").alias("n")
        )
        .where("n > 1")
    )
    duplicates = join_summary(candidates, originals, "content").where(
        "key != original.key"
    )
    return duplicates.select("key", "original").distinct()


def write_warc(
    pages: DataFrame,
    folder: str,
    date: str = UNKNOWN_DATE,
    max_file_bytes: int = MAX_FILE_BYTES,
    shard_bytes: int = SHARD_BYTES,
    min_shards: int = MIN_SHARDS,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write a record for each row of `page_id`, `url` and `html`, and return the manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest id gets the
    response record and the others get revisit records. A file exceeds `max_file_bytes` only if it
    contains a single oversized record. Each shard has about `shard_bytes` of payload, or less if
    needed to reach `min_shards`.

    Null html is written as an empty payload, and long html is never truncated. A null or empty url
    becomes `about:blank`; otherwise characters not allowed in a header are percent-encoded. A null
    id sorts first and is omitted from the headers. Ties on id are broken by a hash of url and
    payload. Duplicate rows each get a record, all of the same type. Other columns are ignored, and
    empty input produces an empty manifest. Raises `FileExistsError` if the folder already has a
    manifest.
    """
    spark = pages.sparkSession
    folder = storage.qualify_path(spark, folder)
    if _list_manifests(spark, folder):
        raise FileExistsError(f"{folder} already holds a finished archive")
    file_system, hadoop_path = storage.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)

    page_id = F.col("page_id").cast("long")
    url = valid_text("url")
    payload = text_or_empty("html").cast("binary")
    records = pages.select(
        page_id, url, payload, _sort_key(page_id, url, payload)
    ).toDF("page_id", "url", "text", "key")
    with ScratchDirectory(spark) as scratch:
        # Deduplicate payloads by SHA-256, because SHA-1 has known collisions.
        content_hash = F.unhex(F.sha2("text", 256))
        n_bytes = F.length("text").cast("long")
        index = scratch.table(
            records.select(
                "key",
                "page_id",
                content_hash.alias("content"),
                n_bytes.alias("n_bytes"),
            )
        )
        bounds = _compute_range_bounds(index, shard_bytes, min_shards)

        @F.arrow_udf("long")
        def assign_shard(keys: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(bounds, np.array(keys.to_pylist(), str), "right")
            )

        # Union the revisit markers instead of joining them, so payloads are shuffled only once.
        record_window = Window.partitionBy("shard", "key")
        sorted_records = (
            records.unionByName(_find_revisits(index, min_revisit_bytes, scratch), True)
            .withColumn("shard", assign_shard("key"))
            .repartition(2 * len(bounds) + 1, "shard")
            .withColumn("original", F.max("original").over(record_window))
            .where(F.col("text").isNotNull())
            .sortWithinPartitions("shard", "key")
        )
        write = partial(_write, folder=folder, max_file_bytes=max_file_bytes, date=date)
        manifest = scratch.table(
            sorted_records.mapInArrow(write, from_arrow_schema(_MANIFEST))
        )
        return save_table(manifest, f"{folder}/manifests/{uuid.uuid4().hex}")


def _list_manifests(spark: SparkSession, folder: str) -> list[str]:
    return storage.list_committed_tables(spark, f"{folder}/manifests")


def _parse_header_fields(lines: Iterable[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _parse_records(stream: BinaryIO, name: str) -> Iterator[tuple]:
    """Parse page records from a decompressed archive, verifying each record's digests."""
    while version := stream.readline():
        fields = _parse_header_fields(
            iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
        )
        block = stream.read(int(fields["content-length"]))
        is_framed = version.startswith(b"WARC/") and stream.read(4) == b"\r\n\r\n"
        if (
            not is_framed
            or _format_digest(hashlib.sha1(block).digest())
            != fields["warc-block-digest"]
        ):
            raise ValueError(f"{name} has a damaged record")
        if fields["warc-type"] == "warcinfo":
            continue
        http_headers, _, payload = block.partition(b"\r\n\r\n")
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
        is_response = fields["warc-type"] == "response"
        if is_response and hashlib.sha1(payload).digest() != digest:
            raise ValueError(f"{name} has a payload that doesn't match its digest")
        page_id, refers_to = map(fields.get, ("warc-page-id", "warc-refers-to-page-id"))
        yield (
            name,
            page_id and int(page_id),
            fields["warc-target-uri"],
            fields["warc-type"],
            refers_to and int(refers_to),
            int(_parse_header_fields(http_headers.split(b"\r\n"))["content-length"]),
            digest.hex(),
            payload if is_response else None,
        )


def _read(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    file_system, root = storage.resolve_arrow_path(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        buffer, n_bytes, n_records = [], 0, 0
        with file_system.open_input_stream(f"{root}/{entry['file']}", "gzip") as stream:
            for n_records, record in enumerate(
                _parse_records(io.BufferedReader(stream), entry["file"]), 1
            ):
                buffer.append(record)
                n_bytes += 512 + len(record[-1] or b"")
                if n_bytes >= arrays.BLOCK_BYTES:
                    yield _to_record_batch(buffer, _RECORDS)
                    buffer, n_bytes = [], 0
        if n_records != entry["n_records"]:
            raise ValueError(
                f"{entry['file']} has {n_records} of {entry['n_records']} records"
            )
        if buffer:
            yield _to_record_batch(buffer, _RECORDS)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the WARC files listed in a folder's manifest, failing on corrupt or truncated files.

    Returns `file`, `page_id`, `url`, `record_type`, `refers_to`, the full payload's length and hex
    SHA-1 as `payload_bytes` and `payload_digest`, and `payload`, which is null for revisit records.
    """
    folder = storage.qualify_path(spark, folder)
    if not (manifest_paths := _list_manifests(spark, folder)):
        raise FileNotFoundError(f"{folder} holds no finished archive")
    manifest = spark.read.schema(from_arrow_schema(_MANIFEST)).parquet(
        manifest_paths[0]
    )
    repartitioned = manifest.repartition(max(1, manifest.count()))
    return repartitioned.mapInArrow(
        partial(_read, folder=folder), from_arrow_schema(_RECORDS)
    )
