"""The load jobs, on small files. The broken ones are made up for the tests."""

import io
import math
import os
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from locuslake.operators.harmonize import Lookups
from locuslake.plans.ingest import LoadOptions, check_sources, load_studies
from locuslake.plans.loads import (
    Release,
    adopt_lake,
    backfill_study,
    load_and_split,
    load_release,
)
from locuslake.schema import STANDARD_COLUMNS
from locuslake.sources.formats import (
    ANNOTATION_FILE,
    ASSAY_FILE,
    PROTEIN_FILE,
    TRAIT_FILE,
)
from locuslake.sources.lake import Lake
from locuslake.sources.lookups import SourceError
from locuslake.sources.manifests import trait_entries
from locuslake.sources.origin import Origin, mirror_name
from tests.compare import assert_rows, to_tuples
from tests.files import (
    assay_line,
    association_row,
    gzip_text,
    protein_line,
    snapshot_files,
    make_tar,
    trait_line,
    write_object,
    write_parquet,
)

OLD_BETA = 9.0
TWO_CHROMOSOMES = LoadOptions(expected_chromosomes=(1, 23))


def archive(*lines: tuple) -> bytes:
    return make_tar(
        {f"{n}.gz": gzip_text(ASSAY_FILE, [line]) for n, line in enumerate(lines)}
    )


@pytest.fixture(scope="module")
def release(tmp_path_factory) -> Release:
    release_dir = tmp_path_factory.mktemp("release")
    large_payload = gzip_text(TRAIT_FILE, [trait_line(1, pos) for pos in range(5000)])
    sources = {
        "h://x/new.gz": gzip_text(
            TRAIT_FILE, [trait_line(1, 1, "NaN"), trait_line(None, 2)]
        ),
        "h://x/whole.gz": gzip_text(TRAIT_FILE, [trait_line(1, 1), trait_line(23, 2)]),
        "h://x/cut.gz": large_payload[:-200],
        "h://x/bare.gz": gzip_text(TRAIT_FILE, []),
        "h://x/no id.gz": gzip_text(TRAIT_FILE, [(1, 1)]),
        "p/part": gzip_text(
            PROTEIN_FILE, [protein_line("chr1", 1), protein_line("7", 2)]
        ),
        "p/y": gzip_text(PROTEIN_FILE, [protein_line("chr1", 1), ("chrY", 2)]),
        "e1": archive(
            assay_line(1, 1), assay_line(23, 2), assay_line(None, 2), assay_line(23, 3)
        ),
        "e2": make_tar({"README": b"nothing"}),
    }
    for src, content in sources.items():
        (release_dir / mirror_name(src)).write_bytes(content)
    trait_names = ["new", "whole", "cut", "bare", "no id", "flat", "new"]
    (release_dir / "traits.tsv").write_text(
        "note\tpath_https\n"
        + "".join(f"-\th://x/{name}.gz\n" for name in trait_names)
        + "-\t\n"
    )
    (release_dir / "proteins.csv").write_text(
        "filename,urls\n0042,p/part\ny,p/y\nwhole,p/gone\nlost,\n"
    )
    (release_dir / "annotation.gz").write_bytes(
        gzip_text(ANNOTATION_FILE, [("v1", 0.25, "x"), ("v2",)])
    )
    catalog = [
        ("e1", "Part.tar", "f"),
        ("e2", "None.tar", "f"),
        ("e3", "Elsewhere.tar", "g"),
    ]
    write_parquet(
        release_dir / "catalog",
        dict.fromkeys(["id", "name", "parentId"], "string"),
        catalog,
    )
    mapping = [("v1", "rs1", 1), ("v2", "rs2", 2)]
    write_parquet(
        release_dir / "mapping",
        {"ID": "string", "rsid": "string", "POS38": "int"},
        mapping,
    )
    return Release(
        trait_manifest=str(release_dir / "traits.tsv"),
        protein_manifest=str(release_dir / "proteins.csv"),
        allele_annotation=str(release_dir / "annotation.gz"),
        assay_catalog=str(release_dir / "catalog"),
        assay_folder="f",
        build_mapping=str(release_dir / "mapping"),
        origin=Origin(str(release_dir)),
    )


def make_existing_lake(spark, root: Path) -> Lake:
    """Create a lake with flat, complete and partial studies.

    Some have no source file, so skipping a study must not access its source.
    """
    write_object(root, "trait/flat.parquet", [association_row(1, 1, OLD_BETA)])
    existing_partitions = {
        ("trait", "whole"): (1, 23),
        ("protein", "whole"): (1, 23),
        ("protein", "0042"): (1, 24),
        ("protein", "y"): (1,),
        ("assay", "part"): (1,),
    }
    for (dataset, study), chromosomes in existing_partitions.items():
        for chrom in chromosomes:
            write_object(
                root,
                f"{dataset}/chr{chrom}/{study}.parquet",
                [association_row(chrom, 1, OLD_BETA)],
            )
    return Lake(spark, str(root))


def release_with_single_manifest(release: Release, manifest_field: str) -> Release:
    other_fields = {"trait_manifest", "protein_manifest", "assay_catalog"} - {
        manifest_field
    }
    return replace(release, **dict.fromkeys(other_fields))


@pytest.fixture(scope="module")
def loaded(spark, release, tmp_path_factory):
    root = tmp_path_factory.mktemp("lake")
    lake = make_existing_lake(spark, root)
    return root, lake, load_release(lake, release, TWO_CHROMOSOMES)


def test_every_entry_is_reported(loaded):
    assert_rows(
        loaded[2].drop("error"),
        [
            ("trait", "1", "new", "written", 2, 0),
            ("trait", "2", "whole", "written", 2, 0),
            ("trait", "3", "cut", "failed", 0, 0),
            ("trait", "4", "bare", "failed", 0, 0),
            ("trait", "5", "no id", "written", 0, 0),
            ("trait", "6", "flat", "skipped_flat", 0, 0),
            ("trait", "7", "new", "skipped_repeat", 0, 0),
            ("trait", "8", None, "skipped_no_name", 0, 0),
            ("protein", "1", "0042", "written", 1, 1),
            ("protein", "2", "y", "failed", 0, 0),
            ("protein", "3", "whole", "skipped_complete", 0, 0),
            ("protein", "4", "lost", "failed", 0, 0),
            ("assay", "e1", "part", "written", 1, 1),
            ("assay", "e2", "none", "failed", 0, 0),
        ],
    )


def test_failures_report_root_cause(loaded):
    errors = dict(
        to_tuples(loaded[2].filter("error IS NOT NULL").select("study", "error"))
    )
    expected_messages = {
        "cut": "ended before the end-of-stream",
        "bare": "no rows",
        "y": "neither a number nor X on data line 2",
        "lost": "names no source",
        "none": "no .gz file",
    }
    assert errors.keys() == expected_messages.keys()
    assert all(
        expected_messages[study] in error for study, error in errors.items()
    ), errors


def test_traits_are_stored_flat_with_standard_columns(loaded):
    root, lake, _ = loaded
    assert_rows(
        lake.rows("flat").select("study", *STANDARD_COLUMNS),
        [
            ("flat", *association_row(1, 1, OLD_BETA)),
            ("new", *association_row(1, 1, math.nan)),
            ("new", *association_row(None, 2)),
            ("whole", *association_row(1, 1)),
            ("whole", *association_row(23, 2)),
        ],
    )
    [parquet_file] = (root / "flat/dataset=trait/study=new").iterdir()
    assert tuple(pq.read_schema(parquet_file).names) == STANDARD_COLUMNS


def test_protein_load_overwrites_only_incoming_partitions(loaded):
    assert_rows(
        loaded[1]
        .rows("split", ["protein"])
        .filter("study != 'whole'")
        .drop("dataset", "layout"),
        [
            ("0042", *association_row(1, 1), "0042"),
            ("0042", *association_row(24, 1, OLD_BETA), None),
            ("y", *association_row(1, 1, OLD_BETA), None),
        ],
    )


def test_assay_load_adds_only_missing_partitions(loaded):
    assert_rows(
        loaded[1].rows("split", ["assay"]).drop("dataset", "layout"),
        [
            ("part", *association_row(1, 1, OLD_BETA), None),
            ("part", *association_row(23, 2), "Part.tar"),
        ],
    )


def test_load_is_idempotent(loaded, release):
    _, lake, _ = loaded
    rows_before = to_tuples(lake.all_rows())
    load_release(lake, release, TWO_CHROMOSOMES)
    assert_rows(lake.all_rows(), rows_before)


def test_batched_load_produces_same_rows_and_report(spark, loaded, release, tmp_path):
    lake = make_existing_lake(spark, tmp_path)
    report_df = load_release(
        lake, release, replace(TWO_CHROMOSOMES, studies_per_wave=5)
    )
    assert_rows(report_df, to_tuples(loaded[2]))
    assert_rows(lake.all_rows(), to_tuples(loaded[1].all_rows()))


def test_limited_load_is_split_and_skipped_on_rerun(spark, release, tmp_path):
    lake = Lake(spark, str(tmp_path))
    limited_release = replace(
        release_with_single_manifest(release, "trait_manifest"), trait_limit=2
    )
    _, split_report_df = load_and_split(lake, limited_release)
    assert_rows(
        split_report_df.select("study", "retirable"), [("new", False), ("whole", True)]
    )
    assert_rows(
        lake.rows("split").select("chr", "file_name"),
        [(1, "new"), (1, "whole"), (23, "whole")],
    )

    next((tmp_path / "flat/dataset=trait/study=whole").iterdir()).unlink()
    report_df = load_release(
        lake, limited_release, replace(TWO_CHROMOSOMES, skip_split_traits=True)
    )
    assert_rows(report_df.select("status"), [("skipped_flat",), ("skipped_complete",)])


def test_task_retry_after_mid_file_crash_does_not_lose_or_duplicate_rows(
    spark, tmp_path
):
    n_lines = 100_000
    content = gzip_text(TRAIT_FILE, [trait_line(1, pos) for pos in range(n_lines)])

    class CrashOnceStream(io.BytesIO):
        def read(self, size):
            if (
                self.tell() > len(content) / 2
                and TaskContext.get().attemptNumber() == 0
            ):
                (tmp_path / "died").touch()
                os._exit(1)
            return super().read(size)

    class CrashOnceResolver(Origin):
        def open(self, src):
            return CrashOnceStream(content)

    lake = Lake(spark, str(tmp_path / "lake"))
    entries_df = trait_entries(spark.sql("SELECT 1 line_no, 'large.gz' path_https"))
    assert (
        load_studies(lake, entries_df, CrashOnceResolver()).first().rows_written
        == n_lines
    )
    assert (tmp_path / "died").exists()
    counts_df = lake.rows("flat").selectExpr("count(*)", "count(DISTINCT pos)")
    assert_rows(counts_df, [(n_lines, n_lines)])


def test_rerun_completes_partially_written_partition(spark, release, tmp_path):
    class PartialWriteLake(Lake):
        def write(self, layout, rows, datasets):
            if datasets:
                super().write(layout, rows.filter("pos != 3"), datasets)
                raise InterruptedError

    mapping = [(f"v{n}", f"rs{n}", n) for n in (1, 2, 3)]
    write_parquet(
        tmp_path / "m", {"ID": "string", "rsid": "string", "POS38": "int"}, mapping
    )
    assay_release = replace(
        release_with_single_manifest(release, "assay_catalog"),
        build_mapping=str(tmp_path / "m"),
    )
    with pytest.raises(InterruptedError):
        load_release(
            PartialWriteLake(spark, str(tmp_path)), assay_release, TWO_CHROMOSOMES
        )
    chr1_snapshot = snapshot_files(tmp_path / "split/dataset=assay/chr=1")
    lake = Lake(spark, str(tmp_path))
    load_release(lake, assay_release, TWO_CHROMOSOMES)
    assert_rows(lake.rows("split").select("chr", "pos"), [(1, 1), (23, 2), (23, 3)])
    assert snapshot_files(tmp_path / "split/dataset=assay/chr=1") == chr1_snapshot


def test_lookup_is_read_once_per_batch(spark, release, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    annotation_df = release.lookups(spark, ["protein"]).allele_annotation
    lookups = Lookups(annotation_df.mapInArrow(count_rows, annotation_df.schema))
    entries_df = release_with_single_manifest(release, "protein_manifest").entries(
        spark
    )
    load_studies(
        Lake(spark, str(tmp_path)), entries_df, release.origin, lambda datasets: lookups
    )
    assert rows_read.value == annotation_df.count()


def test_annotation_is_not_read_when_no_studies_are_pending(spark, release, tmp_path):
    for study in ("0042", "y", "whole", "lost"):
        write_object(tmp_path, f"protein/{study}.parquet", [association_row(1, 1)])
    protein_release = replace(
        release_with_single_manifest(release, "protein_manifest"),
        allele_annotation=f"{tmp_path}/absent",
    )
    report_df = load_release(Lake(spark, str(tmp_path)), protein_release)
    assert_rows(report_df.select("status").distinct(), [("skipped_flat",)])


def test_loads_sources_with_skewed_file_sizes(spark, tmp_path):
    row_counts = [20_000] + [1] * 4 * spark.sparkContext.defaultParallelism
    for study_id, row_count in enumerate(row_counts):
        lines = [trait_line(1, pos) for pos in range(row_count)]
        (tmp_path / f"{study_id}.gz").write_bytes(gzip_text(TRAIT_FILE, lines))
    manifest_df = spark.range(len(row_counts)).selectExpr(
        "id line_no", "concat(id, '.gz') path_https"
    )
    lake = Lake(spark, str(tmp_path / "lake"))
    report_df = load_studies(lake, trait_entries(manifest_df), Origin(str(tmp_path)))
    assert_rows(
        report_df.selectExpr("int(study)", "rows_written"), enumerate(row_counts)
    )


def test_adopts_lake_with_custom_folders_in_place(spark, release, tmp_path):
    folders = {"trait": "old/Traits 4", "protein": "old/_p", "assay": "Panels"}
    write_object(
        tmp_path, "old/Traits 4/flat.parquet", [association_row(1, 1, OLD_BETA)]
    )
    for key in ("old/_p/chr1/whole", "old/_p/chr23/whole", "Panels/chr1/part"):
        write_object(tmp_path, f"{key}.parquet", [association_row(1, 1, OLD_BETA)])
    result = adopt_lake(Lake(spark, str(tmp_path), folders), release, TWO_CHROMOSOMES)
    assert_rows(
        result.partitions.filter("study != 'new'").select(
            "folder", "study", "chr", "origin"
        ),
        [
            ("old/Traits 4", "flat", 1, "moved"),
            *(("old/Traits 4", "whole", chrom, "loaded") for chrom in (1, 23)),
            *(("old/_p", "whole", chrom, "kept") for chrom in (1, 23)),
            ("old/_p", "0042", 1, "loaded"),
            ("Panels", "part", 1, "kept"),
            ("Panels", "part", 23, "loaded"),
        ],
    )
    assert result.load_report.filter(
        "study IN ('flat', 'whole') AND status = 'failed'"
    ).isEmpty()
    assert {path.name for path in tmp_path.iterdir()} == {"old", "Panels", "_records"}


def test_dry_run_reports_same_failures_as_load(spark, loaded, release):
    dry_run_df = check_sources(release.entries(spark), release.origin)
    attempted_df = (
        loaded[2]
        .filter("status IN ('written', 'failed')")
        .select("dataset", "study", "error")
    )
    actual_df = dry_run_df.join(attempted_df, ["dataset", "study"], "semi").select(
        *attempted_df.columns
    )
    assert_rows(actual_df, to_tuples(attempted_df))


def test_backfill_ignores_incomplete_files_and_preserves_complete_files(
    spark, release, tmp_path
):
    lake = make_existing_lake(spark, tmp_path)
    uncommitted_keys = [
        "split/.spark-staging-1/dataset=assay/chr=23/study=part/part-0.parquet",
        "split/dataset=assay/chr=23/study=part/_temporary/part-0.parquet",
        "assay/chr23/part.parquet.tmp",
    ]
    for key in uncommitted_keys:
        write_object(tmp_path, key, [association_row(23, 2, OLD_BETA)])
    (tmp_path / "assay/chr23/part.parquet").touch()
    partition_dir = tmp_path / "split/dataset=assay/chr=23/study=part"
    other_files_before = (
        snapshot_files(tmp_path).items() - snapshot_files(partition_dir).items()
    )

    result_df = backfill_study(
        lake, release_with_single_manifest(release, "assay_catalog"), "e1"
    ).rows
    assert_rows(
        result_df.select("chr", "beta", "is_new"),
        [(1, OLD_BETA, False), (23, 0.5, True)],
    )
    assert [path.suffix for path in partition_dir.iterdir()] == [".parquet"]
    assert (
        snapshot_files(tmp_path).items() - snapshot_files(partition_dir).items()
        == other_files_before
    )


def test_backfill_raises_on_unreadable_source(spark, release, tmp_path):
    with pytest.raises(SourceError, match="e3: unreadable: FileNotFoundError"):
        backfill_study(
            Lake(spark, str(tmp_path)),
            release_with_single_manifest(release, "assay_catalog"),
            "e3",
        )


def test_backfill_returns_no_rows_for_unknown_entry(spark, release, tmp_path):
    lake = make_existing_lake(spark, tmp_path)
    assert backfill_study(
        lake, release_with_single_manifest(release, "assay_catalog"), "unknown"
    ).rows.isEmpty()


def test_load_fails_fast_on_malformed_or_missing_lookup(spark, release, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    (tmp_path / "lookup.gz").write_bytes(gzip_text(ANNOTATION_FILE, [("v1", "high")]))
    with pytest.raises(SourceError, match="bad_number"):
        load_release(
            lake, replace(release, allele_annotation=str(tmp_path / "lookup.gz"))
        )
    with pytest.raises(ValueError, match="build mapping"):
        load_release(lake, replace(release, build_mapping=None))
    assert not (tmp_path / "lake").exists()
