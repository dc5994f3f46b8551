import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark import TaskContext

from locuslake.llm import warc
from locuslake.llm.queries import WARC_RECORDS_SQL, warc_records
from locuslake.llm.warc import read_warc, write_warc
from tests.compare import assert_matches_sql, assert_rows, to_tuples
from tests.llm.corpus import random_prose, with_clashing_columns


def make_pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_clashing_columns(df)


def archives(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in folder.iterdir() if path.is_file()}


def test_edge_case_pages_round_trip(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    long = random_prose(1, 300_000)
    # This synthetic page mimics the boundary between two WARC records.
    fake_boundary = "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0"
    rows = [(1, "u", large), (3, "u", large), (3, "u", large), (None, "u", large)]
    rows += [
        (4, "u", small),
        (5, "u", small),
        (-6, None, None),
        (7, "é \r\nX: y", fake_boundary),
    ]
    write_warc(make_pages(spark, [*rows, (0, "", long)]), str(tmp_path))
    records_df = read_warc(spark, str(tmp_path)).drop("file", "payload_digest")
    assert_rows(
        records_df,
        [
            (1, "u", "revisit", 3, 1000, None),
            (None, "u", "revisit", 3, 1000, None),
            *[(3, "u", "response", None, 1000, large.encode())] * 2,
            (4, "u", "response", None, 999, small.encode()),
            (5, "u", "response", None, 999, small.encode()),
            (-6, "about:blank", "response", None, 0, b""),
            (
                7,
                "%C3%A9%20%0D%0AX:%20y",
                "response",
                None,
                len(fake_boundary),
                fake_boundary.encode(),
            ),
            (0, "about:blank", "response", None, len(long.encode()), long.encode()),
        ],
    )
    lines = b"".join(map(gzip.decompress, archives(tmp_path).values())).split(b"\r\n")
    record_ids = [
        line.split()[1] for line in lines if line.startswith(b"WARC-Record-ID:")
    ]
    assert len(set(record_ids)) == len(record_ids)
    assert {
        line.split()[1] for line in lines if line.startswith(b"WARC-Refers-To:")
    } < set(record_ids)


def test_files_are_sorted_size_limited_and_independent_of_partitioning(spark, tmp_path):
    rows = [
        (n, f"https://example.org/{n}", random_prose(n % 150, 150))
        for n in range(-50, 150)
    ]
    for name, n_partitions in (("a", 1), ("b", 7)):
        pages_df = make_pages(spark, rows).repartition(n_partitions)
        manifest_df = write_warc(
            pages_df, str(tmp_path / name), max_file_bytes=20_000, min_shards=3
        )
    files = archives(tmp_path / "a")
    assert files == archives(tmp_path / "b")
    assert len(files) > 6 and max(map(len, files.values())) <= 20_000
    expected = [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert_rows(manifest_df.select("file", "n_bytes", "sha256"), expected)
    ranges = to_tuples(
        manifest_df.orderBy("file").select("first_page_id", "last_page_id")
    )
    assert [n for first, last in ranges for n in range(first, last + 1)] == list(
        range(-50, 150)
    )


def test_task_retry_after_partial_write_is_idempotent(spark, tmp_path, monkeypatch):
    pages_df = make_pages(spark, [(n, "u", random_prose(n, 150)) for n in range(60)])
    original_page_record = warc._page_record
    write_options = {"max_file_bytes": 10_000, "min_shards": 1}
    write_warc(pages_df, str(tmp_path / "calm"), **write_options)

    def fail_on_first_attempt(page: dict, repeat: int, date: str) -> bytes:
        if page["page_id"] == 45 and TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")
        return original_page_record(page, repeat, date)

    monkeypatch.setattr(warc, "_page_record", fail_on_first_attempt)
    manifest_df = write_warc(pages_df, str(tmp_path / "troubled"), **write_options)
    files = archives(tmp_path / "troubled")
    committed_files = {
        name: files.pop(name) for (name,) in to_tuples(manifest_df.select("file"))
    }
    assert committed_files == archives(tmp_path / "calm")
    assert [Path(name).suffix for name in files] == [".open"]


def test_manifest_defines_committed_archive(spark, tmp_path):
    (tmp_path / "pages-99999-00000.warc.gz").write_bytes(b"left by a run that died")
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    (name,) = (
        write_warc(make_pages(spark, [(1, "u", "x")]), str(tmp_path))
        .select("file")
        .first()
    )
    assert read_warc(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        write_warc(make_pages(spark, []), str(tmp_path))
    (tmp_path / name).write_bytes(gzip.compress(b""))
    with pytest.raises(Exception, match="0 of 1 records"):
        read_warc(spark, str(tmp_path)).count()


def test_archive_round_trips_through_mount_table(spark, mounted_dir):
    write_warc(make_pages(spark, [(1, "u", "x")]), f"{mounted_dir}/crawl")
    assert_rows(
        read_warc(spark, f"{mounted_dir}/crawl").select("page_id", "payload"),
        [(1, b"x")],
    )


def test_empty_table(spark, tmp_path):
    assert write_warc(make_pages(spark, []), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(warc_records(spark, sample_dir), WARC_RECORDS_SQL, sample_dir)
