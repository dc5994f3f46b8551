"""Download a release's source files from their publishers into a mirror folder.

Loads can read directly from publishers, but a mirror avoids downloading again on reruns and
remains available after download links expire.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from locuslake.operators.reconcile import join_null_safe
from locuslake.sources.origin import MAX_DOWNLOADS, Origin, mirror_name
from locuslake.sources.unpack import (
    BLOCK_BYTES,
    READ_ERRORS,
    validate_container,
    format_error,
)
from locuslake.storage import resolve_arrow_path, qualify_path
from locuslake.workspace import freeze

FETCHED = "fetched"
PRESENT = "present"
FAILED = "failed"

_OUTCOME_SCHEMA = pa.schema(
    {
        "src": pa.string(),
        "status": pa.string(),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
        "error": pa.string(),
    }
)


def _download_source(
    source: dict, resolver: Origin, file_system: fs.FileSystem, folder: str
) -> dict:
    """Stream a source to a temporary file, validate it and move it to its final path.

    Mirrored files are never downloaded again, so login pages and truncated files must be rejected.
    """
    target_path = f"{folder}/{mirror_name(source['src'] or '')}"
    if (file_info := file_system.get_file_info(target_path)).is_file:
        return {"status": PRESENT, "size_bytes": file_info.size}
    temp_path = f"{folder}/.partial-{uuid.uuid4().hex}"
    digest, size_bytes = hashlib.sha256(), 0
    with resolver.open(source["src"]) as body:
        sink = file_system.open_output_stream(temp_path, compression=None)
        try:
            with sink:
                while block := body.read(BLOCK_BYTES):
                    digest.update(block)
                    size_bytes += sink.write(block)
            with file_system.open_input_stream(
                temp_path, None, BLOCK_BYTES
            ) as temp_file:
                validate_container(temp_file, source["dataset"])
        except READ_ERRORS:
            file_system.delete_file(temp_path)
            raise
    file_system.move(temp_path, target_path)
    return {"status": FETCHED, "size_bytes": size_bytes, "sha256": digest.hexdigest()}


def mirror_sources(
    manifest_df: DataFrame,
    mirror_path: str,
    resolver: Origin = Origin(),
    max_downloads: int = MAX_DOWNLOADS,
) -> DataFrame:
    """Download each distinct source missing from the mirror and return a report row per entry.

    `status` is `fetched`, `present` or `failed`. A download also fails if its body isn't a complete
    gzip file or archive. A failed download records an `error`, leaves nothing in the mirror and
    does not affect other downloads.
    """
    mirror_uri = qualify_path(manifest_df.sparkSession, mirror_path)

    def download_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_system, folder = resolve_arrow_path(mirror_uri)
        file_system.create_dir(folder)
        for batch in batches:
            for source in batch.to_pylist():
                try:
                    outcome = _download_source(source, resolver, file_system, folder)
                except READ_ERRORS as error:
                    outcome = {"status": FAILED, "error": format_error(error)}
                yield pa.RecordBatch.from_pylist([outcome | source], _OUTCOME_SCHEMA)

    sources_df = freeze(
        manifest_df.groupBy("src").agg(F.min("dataset").alias("dataset"))
    )
    n_readers = max(1, min(sources_df.count(), max_downloads))
    outcomes_df = freeze(
        sources_df.repartition(n_readers).mapInArrow(
            download_partition, from_arrow_schema(_OUTCOME_SCHEMA)
        )
    )
    return join_null_safe(
        manifest_df.select("dataset", "entry", "src"), outcomes_df, ["src"], "inner"
    )
