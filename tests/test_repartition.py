"""Splitting and reconciling flat studies. The damaged files are made up for the tests."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from locuslake.plans.repartition import (
    reconcile_flat_studies,
    get_deletable_files,
    split_flat_studies,
)
from locuslake.schema import STANDARD_COLUMNS
from locuslake.sources.lake import Lake
from tests.compare import assert_rows, to_tuples
from tests.files import association_row, corrupt_last_row, snapshot_files, write_object

OLD_BETA = 9.0
ROWS = [association_row(1, 1), association_row(1, 1), association_row(2, 2, math.nan)]


def write_corrupt_studies(root: Path) -> None:
    (root / "assay").mkdir(exist_ok=True)
    (root / "assay/junk.parquet").write_bytes(b"not a table")
    write_object(
        root, "assay/typed.parquet", [association_row(1, 1, "text")], beta="string"
    )
    write_object(
        root, "assay/numbered.parquet", [(*association_row(1, 1), 7)], file_name="int"
    )
    pages_path = write_object(root, "assay/pages.parquet", ROWS)
    pages_path.write_bytes(b"PAR1" + b"\xff" * 40 + pages_path.read_bytes()[44:])


@pytest.fixture(scope="module")
def moved(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("lake")
    write_object(root, "trait/t_chr9.parquet", ROWS, chr="bigint")
    write_object(root, "trait/chr1/t_chr9.parquet", [association_row(1, 1, OLD_BETA)])
    write_object(root, "trait/chr3/t_chr9.parquet", [association_row(3, 3, OLD_BETA)])
    write_object(
        root,
        "protein/[p] 5%.parquet",
        [(*row, "P") for row in ROWS],
        file_name="string",
    )
    write_object(root, "protein/chr1/[p] 5%.parquet", ROWS[:2])
    write_object(root, "protein/short.parquet", ROWS)
    write_object(root, "protein/chr1/short.parquet", ROWS[:1])
    write_object(
        root, "assay/loose.parquet", [association_row(None, 1), association_row(1, 1)]
    )
    write_corrupt_studies(root)
    lake = Lake(spark, str(root))
    before = snapshot_files(root)
    return lake, split_flat_studies(lake), before, root


def test_split_report_lists_write_counts_and_deletable_files(moved):
    assert_rows(
        moved[1]
        .filter("error IS NULL")
        .drop("dataset", "flat_paths", "error", "was_moved"),
        [
            ("t_chr9", 2, 0, 0, 3, 0, True),
            ("[p] 5%", 1, 1, 0, 1, 0, True),
            ("short", 1, 1, 1, 1, 0, False),
            ("loose", 1, 0, 0, 1, 1, False),
        ],
    )
    deletable_names = {
        Path(row.path).name for row in get_deletable_files(moved[1]).collect()
    }
    assert deletable_names == {"t_chr9.parquet", "[p] 5%.parquet"}


def test_corrupt_study_is_reported_without_blocking_others(moved):
    failed_df = (
        moved[1]
        .filter("error IS NOT NULL")
        .select("study", "rows_written", "retirable")
    )
    assert_rows(
        failed_df,
        [(study, 0, False) for study in ("junk", "typed", "numbered", "pages")],
    )


def test_split_overwrites_existing_partitions_only_for_trait_dataset(moved):
    assert_rows(
        moved[0].rows("split").select("study", "chr", "beta", "file_name"),
        [
            *[("t_chr9", 1, 0.5, "t_chr9")] * 2,
            ("t_chr9", 2, math.nan, "t_chr9"),
            ("t_chr9", 3, OLD_BETA, None),
            *[("[p] 5%", 1, 0.5, None)] * 2,
            ("[p] 5%", 2, math.nan, "P"),
            ("short", 1, 0.5, None),
            ("short", 2, math.nan, None),
            ("loose", 1, 0.5, None),
        ],
    )


def test_batched_rerun_is_idempotent_and_preserves_source_files(moved):
    lake, _, before, root = moved
    rows = to_tuples(lake.rows("split"))
    assert split_flat_studies(lake, studies_per_wave=4).count() == 8
    assert_rows(lake.rows("split"), rows)
    assert before.items() <= snapshot_files(root).items()


def test_each_table_write_scans_only_its_own_flat_files(spark, tmp_path):
    scanned_files = []

    class ScanRecordingLake(Lake):
        def write(self, layout, rows, datasets):
            scanned_files.append(sorted(Path(file).stem for file in rows.inputFiles()))
            super().write(layout, rows, datasets)

    chr_only_row = (None, 3, *[None] * 8)
    for key in ("old/T/t", "protein/p", "other/o"):
        write_object(
            tmp_path, f"{key}.parquet", [*ROWS, chr_only_row, association_row(None, 4)]
        )
    write_object(tmp_path, "A/empty.parquet", [])
    lake = ScanRecordingLake(spark, str(tmp_path), {"trait": "old/T", "assay": "A"})
    report = split_flat_studies(lake, ["protein", "trait", "assay", "other"])
    assert_rows(
        report.select("study", "rows_written", "rows_null_chr", "error"),
        [*((study, 4, 1, None) for study in "tpo"), ("empty", 0, 0, None)],
    )
    assert_rows(
        lake.rows("split").select("study", *STANDARD_COLUMNS),
        [(study, *row) for study in "tpo" for row in [*ROWS, chr_only_row]],
    )
    assert sorted(filter(None, scanned_files)) == [["o", "p"], ["t"]]


def test_reconciliation_counts_unmatched_rows_and_is_read_only(spark, tmp_path):
    snp, *other_fields, pval, _ = association_row(1, 1)
    cases = {
        "equal": (ROWS, [*ROWS, association_row(3, 3)]),
        "fewer": (ROWS, ROWS[1:]),
        "more": (ROWS[1:], ROWS),
        "unmoved": (ROWS, []),
        "loose": ([*ROWS, association_row(None, 4)], ROWS),
        "shifted null": (
            [(snp, *other_fields, pval, None)],
            [(snp, *other_fields, None, pval)],
        ),
    }
    for study, (flat_rows, split_rows) in cases.items():
        write_object(tmp_path, f"trait/{study}.parquet", flat_rows)
        for chrom in {row[1] for row in split_rows}:
            rows = [(*row, "ignored") for row in split_rows if row[1] == chrom]
            write_object(
                tmp_path, f"trait/chr{chrom}/{study}.parquet", rows, file_name="string"
            )
    write_object(tmp_path, "trait/hollow.parquet", ROWS[:1])
    (tmp_path / "trait/chr1/hollow.parquet").write_bytes(b"not a table")
    before = snapshot_files(tmp_path)

    report = reconcile_flat_studies(Lake(spark, str(tmp_path)))
    assert_rows(
        report.select("study", "flat_rows", "missing_rows", "extra_rows", "retirable"),
        [
            ("equal", 3, 0, 0, True),
            ("fewer", 3, 1, 0, False),
            ("more", 2, 0, 1, False),
            ("unmoved", 3, 3, 0, False),
            ("loose", 4, 1, 0, False),
            ("shifted null", 1, 1, 1, False),
            ("hollow", 1, 1, 0, False),
        ],
    )
    assert snapshot_files(tmp_path) == before


def test_unreadable_rows_in_partially_corrupt_partition_count_as_missing(
    spark, tmp_path
):
    flat_path = write_object(tmp_path, "trait/s.parquet", ROWS[:2])
    partition_path = write_object(tmp_path, "trait/chr1/s.parquet", [])
    pq.write_table(pq.read_table(flat_path), partition_path, row_group_size=1)
    second_row_offset = (
        pq.read_metadata(partition_path).row_group(1).column(0).data_page_offset
    )
    with partition_path.open("r+b") as file:
        file.seek(second_row_offset)
        file.write(b"\xff" * 20)
    report = reconcile_flat_studies(Lake(spark, str(tmp_path)))
    assert_rows(report.select("missing_rows", "retirable"), [(1, False)])


@pytest.mark.parametrize("job", [reconcile_flat_studies, split_flat_studies])
def test_corrupt_partition_blocks_deletion_even_if_all_flat_rows_match(
    spark, tmp_path, job
):
    for study in ("group", "file"):
        write_object(tmp_path, f"assay/{study}.parquet", ROWS[:1])
    corrupt_last_row(write_object(tmp_path, "assay/chr1/group.parquet", ROWS[:2]))
    valid_path = write_object(
        tmp_path, "split/dataset=assay/chr=1/study=file/a.parquet", ROWS[:1]
    )
    valid_path.with_name("b.parquet").write_bytes(b"not a table")
    report = job(Lake(spark, str(tmp_path)))
    assert_rows(
        report.select("retirable", "error"), [(False, "a partition is damaged")] * 2
    )


def test_partial_partition_from_interrupted_split_is_overwritten(spark, tmp_path):
    class PartialWriteLake(Lake):
        def write(self, layout, rows, datasets):
            super().write(layout, rows.filter("pos = 1"), datasets)
            raise InterruptedError

    write_object(
        tmp_path, "assay/s.parquet", [association_row(1, 1), association_row(1, 2)]
    )
    with pytest.raises(InterruptedError):
        split_flat_studies(PartialWriteLake(spark, str(tmp_path)))
    lake = Lake(spark, str(tmp_path))
    assert_rows(
        split_flat_studies(lake).select("rows_written", "retirable"), [(2, True)]
    )
    assert_rows(lake.rows("split").select("pos"), [(1,), (2,)])


def test_empty_lake_returns_empty_report(spark, tmp_path):
    assert split_flat_studies(Lake(spark, str(tmp_path / "absent"))).isEmpty()
