import shutil

import pyarrow.parquet as pq
import pytest

from locuslake.cli import main
from locuslake.sources.formats import TRAIT_FILE
from tests.files import association_row, gzip_text, trait_line, write_object

pytestmark = pytest.mark.usefixtures("spark")


def test_fetch_build_read_and_reconcile_end_to_end(tmp_path, capsys):
    source = tmp_path / "height.gz"
    manifest = tmp_path / "manifest.tsv"
    source.write_bytes(gzip_text(TRAIT_FILE, [trait_line(1, 11), trait_line(23, 22)]))
    manifest.write_text(f"path_https\nfile://{source}\n")
    lake_dir, mirror_dir, save_dir = (
        str(tmp_path / name) for name in ("lake", "mirror", "saved")
    )

    assert main(["fetch", mirror_dir, "--trait-manifest", str(manifest)]) == 0
    source.unlink()
    assert (
        main(
            [
                "build",
                lake_dir,
                "--trait-manifest",
                str(manifest),
                "--source",
                mirror_dir,
            ]
        )
        == 0
    )
    assert main(["read", lake_dir, "--chromosome", "23", "--save", save_dir]) == 0
    assert pq.read_table(save_dir)["snp"].to_pylist() == ["rs22"]

    capsys.readouterr()
    assert main(["reconcile", lake_dir, "--list-retirable"]) == 0
    assert "height" in capsys.readouterr().out


def test_failed_study_returns_nonzero_exit_code(tmp_path, capsys):
    manifest = tmp_path / "manifest.tsv"
    manifest.write_text(f"path_https\n{tmp_path}/absent.gz\n")
    assert (
        main(["load", str(tmp_path / "lake"), "--trait-manifest", str(manifest)]) == 1
    )
    assert "FileNotFoundError" in capsys.readouterr().out


def test_long_report_is_saved_to_lake_without_truncation(tmp_path):
    manifest = tmp_path / "manifest.tsv"
    manifest.write_text(
        "path_https\n" + "".join(f"{tmp_path}/{n}.gz\n" for n in range(120))
    )
    args = ["--trait-manifest", str(manifest), "--max-downloads", "2"]
    assert main(["load", str(tmp_path / "lake"), *args]) == 1
    [report_path] = (tmp_path / "lake/_records/reports").iterdir()
    assert len(set(pq.read_table(report_path)["error"].to_pylist())) == 120


def test_repair_and_export_support_custom_folders(tmp_path):
    write_object(tmp_path, "lake/my traits/chr1/a.parquet", [association_row(1, 1)])
    lake_args = [str(tmp_path / "lake"), "--folder", "trait", "my traits"]
    assert main(["repair", *lake_args]) == 0
    assert main(["export", *lake_args, str(tmp_path / "out")]) == 0
    assert len(list(tmp_path.glob("out/trait-a-*.tsv.gz"))) == 1


def test_migrates_and_lists_keyed_lake(tmp_path, capsys):
    write_object(
        tmp_path / "old",
        "assay/a.parquet",
        [association_row(1, 1), association_row(22, 2)],
    )
    assert main(["migrate", str(tmp_path / "old"), str(tmp_path / "new")]) == 0
    assert main(["list", str(tmp_path / "new")]) == 0
    assert (
        "|2,3,4,5,6,7,8,9,10,11,12,13,14,15,16,17,18,19,20,21,23|"
        in capsys.readouterr().out
    )


@pytest.mark.parametrize(
    ("table", "command"),
    [
        ("assay_rows", "follow-assays --build-mapping {}/build_mapping.parquet"),
        ("downloads", "follow-traits"),
        ("lake_objects", "monitor --of objects"),
    ],
)
def test_stream_processes_files_in_landing_dir(odd_dir, tmp_path, table, command):
    landing_dir, output_dir, checkpoint_dir, save_dir = (
        tmp_path / name for name in ("in", "out", "at", "saved")
    )
    landing_dir.mkdir()
    shutil.copy(f"{odd_dir}/{table}.parquet", landing_dir)
    path_args = map(
        str,
        [landing_dir, output_dir, "--checkpoint", checkpoint_dir, "--save", save_dir],
    )
    assert main([*command.format(odd_dir).split(), *path_args]) == 0
    assert pq.read_table(save_dir).num_rows > 0


def test_runs_query_by_name(odd_dir, capsys):
    assert main(["query", "limit_manifest", odd_dir]) == 0
    assert "t1.gz" in capsys.readouterr().out
