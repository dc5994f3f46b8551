"""Command-line interface with one subcommand per job.

A command prints the first rows of its result, or writes the full result to a new Parquet table
with `--save`. Job reports are always saved in full: by default in the lake's records folder, or in
the shared folder for jobs without a lake. The exit status is 1 if any study or file failed.
"""

import argparse
import inspect
import json
import logging
import time
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locuslake.operators.progress import STUDIES_PER_BATCH, compute_completeness
from locuslake.plans import export, fetch, loads, migrate, release, repair, repartition
from locuslake.plans.ingest import LoadOptions, check_sources
from locuslake.queries import (
    comparisons,
    deliveries,
    downloads,
    inventory,
    quality,
    signals,
    variants,
)
from locuslake.schema import CHROMOSOMES, DATASETS
from locuslake.session import get_session
from locuslake.sources.downloads import DOWNLOAD_SCHEMA
from locuslake.sources.lake import Lake
from locuslake.sources.lookups import read_build_mapping
from locuslake.sources.manifests import read_trait_manifest
from locuslake.sources.origin import MAX_DOWNLOADS, Origin
from locuslake.streaming import monitors, runner
from locuslake.streaming.loads import (
    LatestTraitFiles,
    append_assay_rows,
    read_committed_assay_rows,
)
from locuslake.workspace import make_unique_path, save_table

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame]

QUERIES = {
    name: function
    for module in (
        comparisons,
        deliveries,
        downloads,
        inventory,
        quality,
        signals,
        variants,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _open_lake(spark: SparkSession, args: Arguments) -> Lake:
    return Lake(spark, args.lake, dict(args.folder))


def _release_from_args(args: Arguments) -> loads.Release:
    headers = json.loads(args.http_headers.read_text()) if args.http_headers else {}
    return loads.Release(
        trait_manifest=args.trait_manifest,
        trait_limit=args.trait_limit,
        protein_manifest=args.protein_manifest,
        allele_annotation=args.allele_annotation,
        assay_catalog=args.assay_catalog,
        assay_folder=args.assay_folder,
        build_mapping=args.build_mapping,
        origin=Origin(args.source, args.archives, headers),
    )


def _load_options_from_args(args: Arguments) -> LoadOptions:
    return LoadOptions(
        expected_chromosomes=tuple(args.chromosomes),
        skip_split_traits=args.skip_split_traits,
        studies_per_wave=args.studies_per_wave,
        max_downloads=args.max_downloads,
    )


def _fetch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy the manifests' sources into a mirror folder."""
    release_config = _release_from_args(args)
    return fetch.mirror_sources(
        release_config.entries(spark),
        args.mirror,
        release_config.origin,
        args.max_downloads,
    )


def _check(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fetch and validate the manifests' sources without storing anything."""
    release_config = _release_from_args(args)
    return check_sources(
        release_config.entries(spark), release_config.origin, args.max_downloads
    )


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the studies that are missing from the lake."""
    return loads.load_release(
        _open_lake(spark, args), _release_from_args(args), _load_options_from_args(args)
    )


def _build(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load missing studies, then partition the flat trait studies by chromosome."""
    lake = _open_lake(spark, args)
    return _union_reports(
        *loads.load_and_split(
            lake, _release_from_args(args), _load_options_from_args(args)
        )
    )


def _adopt(spark: SparkSession, args: Arguments) -> DataFrame:
    """Adopt an existing lake in place: finish incomplete loads, then partition all flat studies."""
    result = loads.adopt_lake(
        _open_lake(spark, args), _release_from_args(args), _load_options_from_args(args)
    )
    return _union_reports(result.load_report, result.split_report)


def _union_reports(load_report_df: DataFrame, split_report_df: DataFrame) -> DataFrame:
    return load_report_df.withColumn("job", F.lit("load")).unionByName(
        split_report_df.withColumn("job", F.lit("split")), allowMissingColumns=True
    )


def _backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill the missing chromosomes of one assay catalog entry."""
    return loads.backfill_study(
        _open_lake(spark, args), _release_from_args(args), args.entry
    ).report


def _split(spark: SparkSession, args: Arguments) -> DataFrame:
    """Split flat studies into chromosome partitions."""
    return repartition.split_flat_studies(_open_lake(spark, args), args.datasets)


def _reconcile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare flat studies with their partitions."""
    report_df = repartition.reconcile_flat_studies(
        _open_lake(spark, args), args.datasets
    )
    return (
        repartition.get_deletable_files(report_df) if args.list_retirable else report_df
    )


def _repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """Restore corrupt partitions from flat studies, and reset unrecoverable ones for reloading."""
    return repair.repair_partitions(_open_lake(spark, args), args.datasets)


def _export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write each study as one gzip TSV file sorted by genomic position."""
    return export.export_studies(
        _open_lake(spark, args), args.destination, args.datasets
    )


def _merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert incoming trait rows into the existing partitions, keyed by variant."""
    manifest_df = read_trait_manifest(spark, args.manifest)
    updates_df = spark.read.parquet(args.rows)
    return release.upsert_release(
        _open_lake(spark, args), release.delivered_traits(manifest_df, updates_df)
    )


def _migrate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy a lake into one partitioned table, and count the excluded rows."""
    return migrate.migrate_lake(
        _open_lake(spark, args), Lake(spark, args.new_lake)
    ).left_out


def _list(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the lake's studies with their missing chromosomes, or list its data files."""
    files_df = _open_lake(spark, args).inventory(args.datasets)
    return files_df.drop("uri") if args.files else compute_completeness(files_df)


def _read(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read the stored associations, optionally filtered to one chromosome."""
    return _open_lake(spark, args).associations(args.datasets, args.chromosome)


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query on a folder of tables."""
    return QUERIES[args.name](spark, args.data_dir)


def _follow_assays(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stream and harmonize assay rows from the landing folder."""
    stream_df = runner.read_parquet_stream(
        spark, args.landing, runner.ASSAY_ROW_SCHEMA, args.max_files
    )
    build_mapping = read_build_mapping(spark, args.build_mapping)
    schedule = runner.Schedule(args.checkpoint, args.interval)
    append_assay_rows(stream_df, build_mapping, args.table, schedule).awaitTermination()
    return read_committed_assay_rows(spark, args.table)


def _follow_traits(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stream downloads and keep the latest valid version of each trait file."""
    downloads_df = runner.read_parquet_stream(
        spark, args.landing, DOWNLOAD_SCHEMA, args.max_files
    )
    latest_files = LatestTraitFiles(spark, args.table)
    latest_files.follow(
        downloads_df, runner.Schedule(args.checkpoint, args.interval)
    ).awaitTermination()
    return latest_files.rows()


def _monitor(spark: SparkSession, args: Arguments) -> DataFrame:
    """Maintain a streaming summary of incoming trait rows, downloads or object listings."""
    schema, build_monitor = {
        "hits": (runner.TRAIT_ROW_SCHEMA, monitors.best_hits),
        "downloads": (DOWNLOAD_SCHEMA, monitors.download_health),
        "objects": (
            runner.OBJECT_SCHEMA,
            lambda df: monitors.study_progress(df, args.prefix),
        ),
    }[args.of]
    monitor = build_monitor(
        runner.read_parquet_stream(spark, args.landing, schema, args.max_files)
    )
    monitor.start(
        args.table, runner.Schedule(args.checkpoint, args.interval)
    ).awaitTermination()
    return monitor.current(args.table)


def _lake_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("lake", help="the lake's root folder")
    parser.add_argument(
        "--folder",
        nargs=2,
        action="append",
        default=[],
        metavar=("DATASET", "PATH"),
        help="a dataset's own folder below the root; give it once for each such dataset",
    )


def _dataset_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--datasets", nargs="+", choices=DATASETS, default=DATASETS)


def _release_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--trait-manifest", help="TSV with the column path_https")
    add(
        "--trait-limit",
        type=int,
        help="take only the first lines of the trait manifest",
    )
    add("--protein-manifest", help="CSV with the columns urls and filename")
    add(
        "--allele-annotation",
        help="gzip TSV or .parquet of allele frequencies, for proteins",
    )
    add("--assay-catalog", help="Parquet export of the assay catalog")
    add("--assay-folder", help="id of the catalog folder to load")
    add(
        "--build-mapping",
        help="Parquet table of identifiers and positions, for assay studies",
    )
    add(
        "--archives",
        help="folder or base URL that holds each assay archive under its id",
    )
    add("--source", help="mirror to read all sources from, instead of their publishers")
    add(
        "--http-headers", type=Path, help='JSON file: {"https://host": {header: value}}'
    )
    add("--max-downloads", type=int, default=MAX_DOWNLOADS)


def _load_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--chromosomes",
        type=int,
        nargs="+",
        default=CHROMOSOMES,
        help="those of a whole study",
    )
    add(
        "--skip-split-traits",
        action="store_true",
        help="don't reload complete trait studies",
    )
    add("--studies-per-wave", type=int, default=STUDIES_PER_BATCH)


def _stream_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("landing", help="folder in which Parquet files arrive")
    add("table", help="folder of the output table")
    add("--checkpoint", required=True)
    add("--interval", help='keep running and look this often, such as "1 minute"')
    add("--max-files", type=int, help="files per batch")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="locuslake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *arg_groups: Callable, saves_report: bool = False
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, report_name=name if saves_report else None)
        subparser.add_argument(
            "--save", help="store the whole result in this new folder"
        )
        for add_group in arg_groups:
            add_group(subparser)
        return subparser.add_argument

    add_job = partial(add_command, saves_report=True)
    add_job("check", _check, _release_arguments)
    add_job("load", _load, _lake_arguments, _release_arguments, _load_arguments)
    add_job("build", _build, _lake_arguments, _release_arguments, _load_arguments)
    add_job("adopt", _adopt, _lake_arguments, _release_arguments, _load_arguments)
    add_job("split", _split, _lake_arguments, _dataset_arguments)
    add_job("repair", _repair, _lake_arguments, _dataset_arguments)

    add = add_command("export", _export, _lake_arguments, _dataset_arguments)
    add("destination", help="folder for the files and their index")

    add = add_command("list", _list, _lake_arguments, _dataset_arguments)
    add("--files", action="store_true", help="give a row per file")

    add = add_job("fetch", _fetch, _release_arguments)
    add("mirror", help="folder to copy the sources to")

    add = add_job("backfill", _backfill, _lake_arguments, _release_arguments)
    add("entry", help="id of the catalog entry")

    add = add_job("reconcile", _reconcile, _lake_arguments, _dataset_arguments)
    add(
        "--list-retirable",
        action="store_true",
        help="give only the files safe to delete",
    )

    add = add_job("merge", _merge, _lake_arguments)
    add("manifest", help="the release's trait manifest")
    add("rows", help="Parquet table of the delivered trait rows")

    add = add_job("migrate", _migrate, _lake_arguments)
    add("new_lake", help="root folder of the new lake")

    add = add_command("read", _read, _lake_arguments, _dataset_arguments)
    add("--chromosome", type=int)

    add = add_command("query", _query)
    add(
        "name", choices=sorted(QUERIES), metavar="name", help=", ".join(sorted(QUERIES))
    )
    add("data_dir", help="folder with one {table}.parquet per input table")

    add_command("follow-traits", _follow_traits, _stream_arguments)

    add = add_command("follow-assays", _follow_assays, _stream_arguments)
    add("--build-mapping", required=True)

    add = add_command("monitor", _monitor, _stream_arguments)
    add("--of", choices=["hits", "downloads", "objects"], required=True)
    add(
        "--prefix", default="lake", help="folder of the object keys that holds the lake"
    )
    return parser


def _report_folder(spark: SparkSession, args: Arguments) -> str:
    """Return a unique report path, under the target lake's records folder if the job has a lake."""
    lake_root = vars(args).get("new_lake") or vars(args).get("lake")
    reports_dir = lake_root and Lake(spark, lake_root).records_folder("reports")
    return make_unique_path(
        spark, f"{time.strftime('%Y%m%dT%H%M%S')}-{args.report_name}", reports_dir
    )


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("locuslake").setLevel(logging.INFO)
    spark = get_session()
    result_df = args.run(spark, args)
    if output_dir := args.save or (args.report_name and _report_folder(spark, args)):
        result_df = save_table(result_df, output_dir)
        print(f"The whole result is in {output_dir}")
    has_error_column = "error" in result_df.columns
    if not args.save:
        preview_df = (
            result_df.orderBy(F.col("error").isNull())
            if has_error_column
            else result_df
        )
        preview_df.show(100, truncate=0 if args.report_name else 100)
    return int(has_error_column and not result_df.filter("error IS NOT NULL").isEmpty())
