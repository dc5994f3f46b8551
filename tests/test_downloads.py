"""Reading payloads. All broken files here are made up for the tests."""

import gzip
from collections import defaultdict
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from locuslake.plans.downloaded import load_downloads
from locuslake.queries import downloads as queries
from locuslake.queries.shared_sql import HARMONIZED
from locuslake.queries.tables import lookups
from locuslake.schema import DATASETS
from locuslake.sources.delimited import validate_files, parse_lines, typed_rows
from locuslake.sources.downloads import (
    DOWNLOAD_SCHEMA,
    get_download_verdicts,
    read_downloads,
)
from locuslake.sources.formats import (
    ANNOTATION_FILE,
    ASSAY_FILE,
    FORMATS,
    PROTEIN_FILE,
    TRAIT_FILE,
)
from locuslake.sources.origin import Origin
from locuslake.sources.unpack import unpack_payloads, unpack_sources
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows
from tests.files import (
    assay_line,
    gzip_text,
    protein_line,
    make_tar,
    trait_line,
    write_parquet,
)

TRAIT_PAYLOAD = gzip_text(TRAIT_FILE, [trait_line(1, pos) for pos in range(50)])
MEMBER = gzip_text(ASSAY_FILE, [assay_line(1, 1)])
ARCHIVE = make_tar({"1.gz": MEMBER, "2.gz": MEMBER})
REORDERED_MEMBER = gzip_text(
    ASSAY_FILE, [assay_line(1, 1)[::-1]], ASSAY_FILE.headers[::-1]
)


def make_trait_file(*lines: tuple) -> bytes:
    return gzip_text(TRAIT_FILE, lines)


def make_download_log(spark, files):
    """Build a download log from (kind, payload) pairs, ordered oldest to newest."""
    fetched_at = datetime(2024, 3, 1, tzinfo=UTC)
    rows = [
        (n, "u", kind, "f", fetched_at, 200, payload)
        for n, (kind, payload) in enumerate(files)
    ]
    return spark.createDataFrame(rows, DOWNLOAD_SCHEMA)


def test_long_line_rejects_file_only_at_size_limit(spark, monkeypatch):
    monkeypatch.setattr("locuslake.sources.unpack.MAX_LINE_BYTES", 5000)
    files = [
        (size, "trait", gzip.compress(b"header\n" + b"x" * size))
        for size in (4999, 6000)
    ]
    payloads_df = spark.createDataFrame(
        files, "file_id bigint, file_kind string, payload binary"
    )
    blocks_df = unpack_payloads(payloads_df, block_bytes=64).filter(
        "coalesce(text, problem) IS NOT NULL"
    )
    assert_rows(
        blocks_df.selectExpr("file_id", "length(text)", "problem"),
        [(4999, 4999, None), (6000, None, "unreadable")],
    )


def test_assigns_expected_verdict_for_each_corruption_type(spark):
    invalid_numbers = ["n/a", "0,5", "−1", " 1", "1d", "0x1p3", "NaN", "inf", "1e", "."]
    cases = [
        ("trait", TRAIT_PAYLOAD, "ok", 50),
        ("trait", make_trait_file(), "ok", 0),
        ("trait", make_trait_file((1, 2), ("NA", "+7")), "ok", 2),
        ("trait", TRAIT_PAYLOAD + gzip.compress(b"\r\n\n1\t2\r\n3"), "ok", 52),
        ("protein", gzip_text(PROTEIN_FILE, [protein_line("chrY", 1)]), "ok", 1),
        ("annotation", gzip_text(ANNOTATION_FILE, [("v", 0.5, "more")]), "ok", 1),
        ("assay", make_tar({"README": b"x", "d.gz": None, "1.gz": MEMBER}), "ok", 1),
        *(
            ("trait", payload, "unreadable", None)
            for payload in (None, b"", b"<html>", TRAIT_PAYLOAD[:-4])
        ),
        ("trait", TRAIT_PAYLOAD + gzip.compress(b"\xff\n"), "unreadable", None),
        ("trait", make_trait_file(trait_line(1, "x"))[:-4], "unreadable", None),
        *(
            ("assay", ARCHIVE[:size], "unreadable", None)
            for size in (0, 520, 1024, 1100)
        ),
        ("assay", gzip.compress(ARCHIVE), "unreadable", None),
        ("assay", make_tar({"1.gz": MEMBER, "2.gz": b""}), "unreadable", None),
        ("assay", make_tar({"README": b"x", "d.gz": None}), "no_member", None),
        ("assay", make_tar({}), "no_member", None),
        (
            "assay",
            make_tar({"1.gz": MEMBER, "2.gz": REORDERED_MEMBER}),
            "bad_header",
            None,
        ),
        ("trait", gzip.compress(b""), "bad_header", None),
        (
            "annotation",
            gzip.compress(b"name\teffectAlleleFreq\nv\tx\n"),
            "bad_header",
            None,
        ),
        (
            "trait",
            make_trait_file(trait_line(1, "x"), (*trait_line(1, 1), "")),
            "long_line",
            None,
        ),
        *(
            ("trait", make_trait_file(trait_line(1, 1, x)), "bad_number", None)
            for x in invalid_numbers
        ),
        *(
            ("trait", make_trait_file(trait_line(x, 1)), "bad_number", None)
            for x in (1.0, 2**31, "X")
        ),
    ]
    downloads_df = make_download_log(spark, [case[:2] for case in cases])
    verdicts = (
        get_download_verdicts(downloads_df, list(FORMATS.values()))
        .orderBy("download_id")
        .collect()
    )
    assert [(row.verdict, row.n_rows) for row in verdicts] == [
        case[2:] for case in cases
    ]
    assert all((row.reason is None) == (row.verdict == "ok") for row in verdicts)
    assert verdicts[-1].reason == "no number in column #chrom on data line 1"


def test_resolves_columns_by_name_and_drops_malformed_files(spark):
    line = trait_line(1, 5)
    reordered_file = gzip_text(
        TRAIT_FILE, [("x", *line[::-1])], ["extra", *TRAIT_FILE.headers[::-1]]
    )
    short_line_file = make_trait_file((2, "NA", "", " c", "NA"))
    malformed_file = make_trait_file(line, trait_line(1, "x"))
    downloads_df = make_download_log(
        spark,
        [
            ("trait", payload)
            for payload in (reordered_file, short_line_file, malformed_file)
        ],
    )
    expected = [(0, 1, *line), (1, 1, 2, None, None, " c", "NA", *[None] * 5)]
    assert_rows(read_downloads(downloads_df, TRAIT_FILE).drop("member_name"), expected)


def test_rejects_file_with_missing_blocks(spark):
    files_df = make_download_log(spark, [("trait", TRAIT_PAYLOAD)]).withColumnRenamed(
        "download_id", "file_id"
    )
    blocks_df = unpack_payloads(files_df, block_bytes=100)
    for drop_condition in ("lines_before <=> 0", "line_total IS NOT NULL"):
        lines_df = parse_lines(
            blocks_df.filter(f"NOT ({drop_condition})"), [TRAIT_FILE]
        )
        assert validate_files(lines_df).first().verdict == "unreadable"


def test_large_archives_are_striped_across_readers(spark, tmp_path):
    members = {
        f"{n}.gz": gzip_text(ASSAY_FILE, [assay_line(n, n)] * n) for n in range(1, 7)
    }
    archives = [
        (make_tar({"README": b"x", **members}), "ok", 21),
        (make_tar({"only.gz": MEMBER}), "ok", 1),
        (make_tar(members | {"4.gz": MEMBER[:-4]}), "unreadable", None),
        (make_tar(members)[:3072], "unreadable", None),
        (make_tar(members | {"4.gz": REORDERED_MEMBER}), "bad_header", None),
        (make_tar({"README": b"x"}), "no_member", None),
    ]
    for file_id, (content, *_) in enumerate(archives):
        (tmp_path / str(file_id)).write_bytes(content)
    files_df = spark.range(len(archives)).selectExpr(
        "id file_id", "'assay' file_kind", "'' || id src"
    )
    blocks_df = unpack_sources(
        files_df, Origin(archives=str(tmp_path)), readers=4, stripe_bytes=100
    )
    lines_df = parse_lines(blocks_df, [ASSAY_FILE])

    assert lines_df.filter("file_id = 0 AND line_total > 0").count() == 4
    assert_rows(
        validate_files(lines_df).select("file_id", "verdict", "n_rows"),
        [(file_id, *expected) for file_id, (_, *expected) in enumerate(archives)],
    )
    assert_rows(
        typed_rows(lines_df, ASSAY_FILE).filter("file_id = 0").drop("file_id"),
        [
            (f"{n}.gz", line + 1, *assay_line(n, n))
            for n in range(1, 7)
            for line in range(n)
        ],
    )
    without_third_stripe = (
        "file_id = 0 AND NOT (member_name <=> '3.gz' OR line_total <=> 3)"
    )
    assert (
        validate_files(lines_df.filter(without_third_stripe)).first().verdict
        == "unreadable"
    )


_TEXT = st.text(
    st.characters(exclude_characters="\t\r\n", codec="utf-8"), min_size=1, max_size=9
)
_DOUBLE = st.floats(allow_nan=False, allow_infinity=False)
_FIELDS = [st.integers(-(2**31), 2**31 - 1), st.integers(-(2**63), 2**63 - 1)]
_LINE = st.tuples(
    *(st.none() | strategy for strategy in _FIELDS + [_TEXT] * 3 + [_DOUBLE] * 5)
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    lines=st.lists(_LINE, min_size=5, max_size=30),
    block_bytes=st.integers(1, 300),
    line_end=st.sampled_from(["\n", "\r\n"]),
)
def test_lines_round_trip_for_any_block_size(spark, lines, block_bytes, line_end):
    downloads_df = make_download_log(
        spark, [("trait", gzip_text(TRAIT_FILE, lines, line_end=line_end))]
    )
    blocks_df = unpack_payloads(
        downloads_df.withColumnRenamed("download_id", "file_id"), block_bytes
    )
    rows = (
        typed_rows(parse_lines(blocks_df, [TRAIT_FILE]), TRAIT_FILE)
        .orderBy("line_no")
        .collect()
    )
    assert [row[2:] for row in rows] == [(n, *line) for n, line in enumerate(lines, 1)]


def test_verdicts_match_brute_force(spark, data_dir):
    expected = [
        (
            file["download_id"],
            file["file_kind"],
            verdict,
            len(lines) if verdict == "ok" else None,
        )
        for file, (verdict, _, lines) in brute_force.parse_downloads(data_dir)
    ]
    assert_rows(queries.validate_downloads(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("kind", "scan"),
    [
        ("trait", queries.scan_gzip_tsv),
        ("annotation", queries.scan_ragged_tsv),
        ("assay", queries.scan_tar_members),
    ],
)
def test_scans_match_brute_force(spark, data_dir, kind, scan):
    expected = [
        (file["download_id"], *(line if kind == "assay" else line[1:]))
        for file, parsed in brute_force.parse_downloads(data_dir)
        for line in parsed.lines
        if file["file_kind"] == kind
    ]
    assert expected
    assert_rows(scan(spark, data_dir), expected)


def test_header_layouts_match_brute_force(spark, data_dir):
    fetch_times_by_header = defaultdict(list)
    for file, parsed in brute_force.parse_downloads(data_dir):
        for header in parsed.headers:
            fetch_times_by_header[file["file_kind"], header].append(file["fetched_at"])
    expected = []
    for (kind, header), times in fetch_times_by_header.items():
        required = set(FORMATS[kind].headers)
        column_diffs = (
            ",".join(sorted(columns))
            for columns in (required - set(header), set(header) - required)
        )
        expected.append(
            (kind, ",".join(header), len(times), min(times), max(times), *column_diffs)
        )
    assert_rows(queries.header_drift(spark, data_dir), expected)


def test_loaded_downloads_match_harmonized_source_rows(spark, data_dir, tmp_path):
    for kind in DATASETS:
        files = brute_force.get_latest_valid_downloads(data_dir, kind)
        rows = [
            (file["file_name"], *line[2:])
            for file, parsed in files
            for line in parsed.lines
        ]
        column_types = {"src": "string"} | FORMATS[kind].types
        write_parquet(tmp_path / f"{kind}_rows.parquet", column_types, rows)
    for lookup_file in ("allele_annotation.parquet", "build_mapping.parquet"):
        pq.write_table(
            pq.read_table(f"{data_dir}/{lookup_file}"), tmp_path / lookup_file
        )
    expected_sql = f"""
        WITH {HARMONIZED}
        SELECT * EXCLUDE src, src AS file_name FROM harmonized WHERE chr IS NOT NULL
    """
    assert_matches_sql(
        queries.load_downloaded_studies(spark, data_dir), expected_sql, str(tmp_path)
    )


def test_records_rejections_without_falling_back_to_older_protein_file(
    spark, odd_dir, tmp_path
):
    protein_payloads = [
        gzip_text(PROTEIN_FILE, [protein_line(label, 1)]) for label in ("chr1", "chrY")
    ]
    trait_files = [("trait", make_trait_file(trait_line(3, 1))), ("trait", b"<html>")]
    downloads_df = make_download_log(
        spark, trait_files + [("protein", payload) for payload in protein_payloads]
    )
    result = load_downloads(downloads_df, lookups(spark, odd_dir), str(tmp_path))
    assert_rows(result.associations.select("dataset", "chr"), [("trait", 3)])
    rejected_df = result.rejected.select("download_id", "verdict")
    assert_rows(rejected_df, [(1, "unreadable"), (3, "bad_chromosome")])
    assert (tmp_path / "associations/dataset=trait/chr=3").is_dir()
