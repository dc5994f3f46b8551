"""Reading, migrating and merging into a lake. The unreadable files are made up for the tests."""

import gzip
import math
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from locuslake.plans.export import export_studies, read_export
from locuslake.plans.migrate import migrate_lake
from locuslake.plans.quarantine import validate_and_quarantine
from locuslake.plans.release import upsert_release, with_merge_outcomes
from locuslake.plans.repair import repair_partitions
from locuslake.plans.repartition import split_flat_studies
from locuslake.queries.tables import lake_rows
from locuslake.schema import STANDARD_TYPES, to_ddl
from locuslake.session import overridden
from locuslake.sources.lake import SPLIT_TYPES, Lake
from locuslake.sources.lake_files import LAKE_COLUMNS
from tests.compare import assert_rows, to_tuples
from tests.files import association_row, corrupt_last_row, snapshot_files, write_object

OLD_BETA = 9.0


def write_trait_rows(lake: Lake, *rows: tuple) -> None:
    """Write (study, *standard columns) rows to the trait dataset of the split table."""
    split_rows = [("trait", *row, "stored") for row in rows]
    lake.table("split").replace_partitions(
        lake.spark.createDataFrame(split_rows, to_ddl(SPLIT_TYPES))
    )


def test_special_study_names_round_trip(spark, tmp_path):
    names = [
        "0042",
        "1e3",
        "a b+c",
        "5%20",
        "Mixed",
        "mixed",
        "a/b=c:d",
        "_x",
        "{*}",
        "é",
        "",
    ]
    lake = Lake(spark, str(tmp_path / "a [root] 1%"))
    write_trait_rows(lake, *((name, *association_row(1, 1)) for name in names))
    expected = [(name, 1) for name in names]
    assert_rows(lake.rows("split").select("study", "chr"), expected)
    assert_rows(lake.read_files(lake.inventory()).select("study", "chr"), expected)


def test_keyed_studies_with_special_names_are_listed_migrated_and_split(
    spark, tmp_path
):
    names = [
        "ok",
        "_x",
        ".y",
        "a:b",
        "",
        "a b+c#?",
        "5%20",
        "{*}[1]",
        "é;=&'",
        "t\tb",
        "n\xa0b",
    ]
    root = tmp_path / "a [root] 1%"
    for name in names:
        write_object(
            root, f"trait/{name}.parquet", [association_row(1, 1)], chr="bigint"
        )
        write_object(root, f"trait/chr2/{name}.parquet", [association_row(2, 1)])
    lake = Lake(spark, str(root))
    expected = [
        (name, *association_row(chrom, 1)) for name in names for chrom in (1, 2)
    ]
    assert_rows(
        lake.inventory().groupBy("study").count(), [(name, 2) for name in names]
    )
    migrated_df = migrate_lake(lake, Lake(spark, str(tmp_path / "new"))).rows
    assert_rows(migrated_df.select("study", *STANDARD_TYPES), expected)
    assert split_flat_studies(lake).filter("retirable").count() == len(names)
    assert_rows(lake.rows("split").select("study", *STANDARD_TYPES), expected)


def test_chromosome_filter_is_pushed_down_to_keyed_flat_files(spark, tmp_path, capsys):
    write_object(
        tmp_path, "trait/s.parquet", [association_row(1, 1), association_row(23, 2)]
    )
    Lake(spark, str(tmp_path)).rows("flat", chromosome=23).explain("formatted")
    assert "EqualTo(chr,23)" in capsys.readouterr().out


def test_inventory_lists_only_active_data_files(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    ignored_keys = [
        "chrNone/a.parquet",
        "chr01/a.parquet",
        "old/chr1/a.parquet",
        "chr1/a.parquet.tmp",
    ]
    for key in [
        "chr7_a.parquet",
        "chr1/a.parquet",
        "chr2/a.parquet",
        "chr2/x/a.parquet",
        *ignored_keys,
    ]:
        write_object(tmp_path, f"trait/{key}", [association_row(2, 1, OLD_BETA)])
    write_trait_rows(lake, ("a", *association_row(1, 1)))
    assert_rows(
        lake.inventory().select("study", "layout", "chr", "is_keyed"),
        [
            ("chr7_a", "flat", None, True),
            ("a", "split", 1, False),
            ("a", "split", 2, True),
        ],
    )
    assert_rows(lake.rows("split").select("chr", "beta"), [(1, 0.5), (2, OLD_BETA)])


def test_chromosome_read_uses_one_layout_per_study_and_prunes_partitions(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    write_trait_rows(
        lake, ("both", *association_row(23, 1)), ("both", *association_row(2, 1))
    )
    for study in ("both", "flat"):
        rows = [association_row(23, 2), association_row(2, 2), association_row(None, 2)]
        write_object(tmp_path, f"trait/{study}.parquet", rows)
    write_object(tmp_path, "assay/chr23/keyed.parquet", [association_row(23, 3)])
    write_object(tmp_path, "assay/chr2/keyed.parquet", []).write_bytes(b"unreadable")
    next(tmp_path.glob("split/*/chr=2/*/*.parquet")).write_bytes(b"unreadable")
    assert_rows(
        lake.associations(chromosome=23).select("study", "layout", "pos"),
        [("both", "split", 1), ("flat", "flat", 2), ("keyed", "split", 3)],
    )


def test_partially_split_study_is_read_without_duplicates(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    write_object(
        tmp_path,
        "trait/s.parquet",
        [association_row(chrom, 1) for chrom in (1, 2, None)],
    )
    write_trait_rows(lake, ("s", *association_row(1, 1)))
    expected = [(1, "split"), (2, "flat"), (None, "flat")]
    assert_rows(lake.associations().select("chr", "layout"), expected)
    assert_rows(lake.all_rows().select("chr", "layout"), [*expected, (1, "flat")])


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    literals = dict(
        zip(SPLIT_TYPES, map(F.lit, ("trait", "", *association_row(1, 1), "f")))
    )
    study = F.when(F.col("id") < 10, "small").otherwise("large")
    columns = literals | {"study": study, "pos": F.col("id")}
    df = spark.range(0, 40_000, 1, 8).withColumns(columns)
    with overridden(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        lake.table("split").replace_partitions(df)
    file_counts = dict(to_tuples(lake.inventory().groupBy("study").count()))
    assert file_counts["small"] == 1 < file_counts["large"]
    assert lake.rows("split").count() == 40_000


def test_migration_prefers_split_layout_and_leaves_source_unchanged(spark, tmp_path):
    source_root = tmp_path / "old"
    flat_rows = [
        association_row(1, 1, OLD_BETA),
        association_row(2, 2),
        association_row(None, 3),
    ]
    write_object(source_root, "trait/007.parquet", flat_rows, chr="bigint")
    write_object(
        source_root,
        "trait/chr1/007.parquet",
        [(*association_row(1, 1), "given")],
        file_name="string",
    )
    write_object(source_root, "protein/p 5%.parquet", [association_row(1, 4)])
    before = snapshot_files(source_root)
    for _ in range(2):
        migration = migrate_lake(
            Lake(spark, str(source_root)), Lake(spark, str(tmp_path / "new"))
        )
        assert_rows(
            migration.rows,
            [
                ("trait", "007", *association_row(1, 1), "given", "split"),
                ("trait", "007", *association_row(2, 2), "007", "flat"),
                ("protein", "p 5%", *association_row(1, 4), None, "flat"),
            ],
        )
    assert_rows(migration.left_out, [("trait", "007", "flat", 1)])
    assert snapshot_files(source_root) == before


def test_migration_rejects_same_source_and_target(spark, tmp_path):
    with pytest.raises(ValueError, match="root of its own"):
        migrate_lake(Lake(spark, str(tmp_path)), Lake(spark, f"{tmp_path}/"))


def test_upsert_replaces_matching_variants_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    old_rows = [association_row(1, 1, OLD_BETA)] * 2 + [
        association_row(1, None, OLD_BETA),
        association_row(1, 2, OLD_BETA),
    ]
    write_trait_rows(
        lake, *(("s", *row) for row in [*old_rows, association_row(2, 1, OLD_BETA)])
    )
    new_rows = [
        association_row(1, 1),
        association_row(1, None),
        association_row(1, 3),
        association_row(1, 3),
    ]
    release_df = spark.createDataFrame(
        [("s", *row) for row in new_rows], to_ddl({"study": "string"} | STANDARD_TYPES)
    )
    chr2_before = snapshot_files(tmp_path / "split/dataset=trait/chr=2")

    for pos3_outcome in ("inserted", "updated"):
        changes_df = upsert_release(lake, release_df)
        outcomes_df = with_merge_outcomes(lake.rows("split"), changes_df)
        assert_rows(
            outcomes_df.select("pos", "beta", "file_name", "outcome"),
            [
                (1, 0.5, "s", "updated"),
                (None, 0.5, "s", "updated"),
                *[(3, 0.5, "s", pos3_outcome)] * 2,
            ]
            + [(2, OLD_BETA, "stored", "kept"), (1, OLD_BETA, "stored", "kept")],
        )
    assert snapshot_files(tmp_path / "split/dataset=trait/chr=2") == chr2_before


def make_study_rows(spark, *rows: tuple):
    return spark.createDataFrame(rows, to_ddl({"study": "string"} | STANDARD_TYPES))


def test_split_skips_processed_flat_file_until_it_is_rewritten(spark, tmp_path):
    flat_path = write_object(
        tmp_path,
        "trait/s.parquet",
        [association_row(1, 1, OLD_BETA), association_row(None, 9)],
    )
    lake = Lake(spark, str(tmp_path))
    split_flat_studies(lake)
    upsert_release(
        lake,
        make_study_rows(
            spark, ("s", *association_row(1, 1)), ("s", *association_row(1, 2))
        ),
    )

    # Corrupt the file but preserve its size and mtime, so that any read surfaces as an error.
    content = flat_path.read_bytes()
    timestamps = (flat_path.stat().st_mtime_ns,) * 2
    flat_path.write_bytes(bytes(len(content)))
    os.utime(flat_path, ns=timestamps)
    rerun_report = split_flat_studies(lake).select("was_moved", "rows_written", "error")
    assert_rows(rerun_report, [(True, 0, None)])
    flat_path.write_bytes(content)
    os.utime(flat_path, ns=timestamps)
    expected = [("split", 1, 0.5), ("split", 2, 0.5), ("flat", 9, 0.5)]
    assert_rows(lake.associations().select("layout", "pos", "beta"), expected)

    write_object(tmp_path, "trait/s.parquet", [association_row(1, 7)])
    split_flat_studies(lake)
    assert_rows(lake.associations().select("layout", "pos"), [("split", 7)])


def test_upsert_interrupted_mid_commit_recovers_on_batched_rerun(spark, tmp_path):
    class FailingCommitLake(Lake):
        def write(self, layout, rows, datasets):
            next(tmp_path.glob("split/*/chr=1/study=a/*.parquet")).unlink()
            raise InterruptedError

    lake = Lake(spark, str(tmp_path))
    write_trait_rows(
        lake,
        *(
            (study, *association_row(1, pos, OLD_BETA))
            for study in "ab"
            for pos in (1, 2)
        ),
    )
    release_df = make_study_rows(
        spark, *((study, *association_row(1, 1)) for study in "ab")
    )
    with pytest.raises(InterruptedError):
        upsert_release(FailingCommitLake(spark, str(tmp_path)), release_df)
    with pytest.raises(RuntimeError, match="run again"):
        export_studies(lake, str(tmp_path / "export"))
    assert upsert_release(lake, release_df, studies_per_wave=1).count() == 2
    expected = [(study, *row) for study in "ab" for row in [(1, 0.5), (2, OLD_BETA)]]
    assert_rows(lake.rows("split").select("study", "pos", "beta"), expected)


def test_corrupt_partitions_are_restored_or_treated_as_missing(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    write_object(
        tmp_path, "trait/_s.parquet", [association_row(chrom, 1) for chrom in (1, 2, 3)]
    )
    paths = {
        chrom: write_object(
            tmp_path,
            f"trait/chr{chrom}/_s.parquet",
            [association_row(chrom, 1, OLD_BETA)] * 2,
        )
        for chrom in range(1, 6)
    }
    paths[2].write_bytes(b"")
    corrupt_last_row(paths[3])
    paths[4].write_bytes(paths[4].read_bytes()[:200])
    write_trait_rows(lake, ("_s", *association_row(5, 1)))
    (tmp_path / "split/dataset=trait/chr=5/study=_s/part-1.parquet").touch()
    before = snapshot_files(tmp_path)

    statuses = ["sound", "restored", "restored", "lost", "lost"]
    assert_rows(repair_partitions(lake).select("chr", "status"), enumerate(statuses, 1))
    expected = [
        (1, OLD_BETA, None),
        (1, OLD_BETA, None),
        (2, 0.5, "_s"),
        (3, 0.5, "_s"),
    ]
    assert_rows(lake.associations().select("chr", "beta", "file_name"), expected)
    assert_rows(repair_partitions(lake).select("status"), [("sound",)] * 3)
    assert before.items() <= snapshot_files(tmp_path).items()


def test_corruption_is_detected_in_any_column(spark, tmp_path):
    for column_index in range(11):
        key = f"split/dataset=assay/chr=1/study={column_index}/part-0.parquet"
        path = write_object(
            tmp_path, key, [(*association_row(1, 1), "f")], file_name="string"
        )
        corrupt_last_row(path, column_index)
    assert_rows(
        repair_partitions(Lake(spark, str(tmp_path))).select("status"), [("lost",)] * 11
    )


def test_export_is_sorted_and_round_trips_all_values(spark, tmp_path):
    strings = [None, "", "\t\n\r%09", " a ", "%4EA", "NA", "é"]
    numbers = [-math.inf, 5e-324, 0.1 + 0.2, 1e23, math.inf, math.nan, None]
    rows = [
        (text, 2, 5, "A", "C", *[number] * 5) for text, number in zip(strings, numbers)
    ]
    rows = [*rows[1:], rows[0], *(association_row(10, pos) for pos in range(500))]
    write_object(
        tmp_path, "lake/trait/a:b.parquet", [*reversed(rows), association_row(None, 1)]
    )
    write_object(tmp_path, "lake/trait/loose.parquet", [association_row(None, 1)])
    lake = Lake(spark, str(tmp_path / "lake"))
    export_dir = tmp_path / "export"
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        index_df = export_studies(lake, str(export_dir))
    assert_rows(index_df.drop("dataset", "file"), [("a:b", 507, 1), ("loose", 0, 1)])
    [exported_file] = (path for path in export_dir.iterdir() if path.is_file())
    assert gzip.decompress(exported_file.read_bytes()).startswith(b"snp\tchr\tpos\t")
    actual = to_tuples(read_export(spark, str(export_dir)).orderBy("line_no"))
    assert repr(actual) == repr(
        [("trait", "a:b", n, *row) for n, row in enumerate(rows, 1)]
    )
    with pytest.raises(FileExistsError):
        export_studies(lake, str(export_dir))


def test_quarantine_preserves_all_rows_and_does_not_overwrite_tables(
    spark, odd_dir, tmp_path
):
    df = lake_rows(spark, odd_dir).select(*LAKE_COLUMNS)
    valid_df, quarantined_df = validate_and_quarantine(df, str(tmp_path))
    assert not valid_df.isEmpty()
    assert_rows(valid_df.union(quarantined_df.drop("reasons")), to_tuples(df))
    with pytest.raises(AnalysisException, match="already exists"):
        validate_and_quarantine(df, str(tmp_path))
