"""Entry points for the load jobs, configured with manifest, lookup and lake locations."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locuslake.operators.harmonize import Lookups
from locuslake.plans.ingest import FAILED, WRITTEN, LoadOptions, load_studies
from locuslake.plans.repartition import split_flat_studies
from locuslake.schema import (
    ASSAY,
    DATASETS,
    PARTITION_KEY,
    PROTEIN,
    SPLIT,
    STUDY_KEY,
    TRAIT,
)
from locuslake.sources import manifests
from locuslake.sources.lake import Lake
from locuslake.sources.lake_files import FILE_IDENTITY
from locuslake.sources.lookups import (
    SourceError,
    read_allele_annotation,
    read_build_mapping,
)
from locuslake.sources.origin import Origin
from locuslake.workspace import broadcast_if_small, freeze


@dataclass(frozen=True)
class Release:
    """Input file locations for a release. A publisher is included if its manifest or catalog is set.

    `trait_limit` restricts a trial load to the first N lines of the trait manifest.
    """

    trait_manifest: str | None = None
    trait_limit: int | None = None
    protein_manifest: str | None = None
    allele_annotation: str | None = None
    assay_catalog: str | None = None
    assay_folder: str | None = None
    build_mapping: str | None = None
    origin: Origin = Origin()

    def __post_init__(self) -> None:
        if not (self.trait_manifest or self.protein_manifest or self.assay_catalog):
            raise ValueError("a release needs at least one manifest or catalog")

    def entries(self, spark: SparkSession) -> DataFrame:
        """Return the union of the entries from all configured manifests."""
        entry_dfs = []
        if self.trait_manifest:
            manifest = manifests.read_trait_manifest(spark, self.trait_manifest)
            if self.trait_limit is not None:
                manifest = manifests.first_lines(manifest, self.trait_limit)
            entry_dfs.append(manifests.trait_entries(manifest))
        if self.protein_manifest:
            manifest = manifests.read_protein_manifest(spark, self.protein_manifest)
            entry_dfs.append(manifests.protein_entries(manifest))
        if self.assay_catalog:
            if not self.assay_folder:
                raise ValueError("an assay catalog needs the folder to load")
            catalog = manifests.read_assay_catalog(spark, self.assay_catalog)
            entry_dfs.append(manifests.assay_entries(catalog, self.assay_folder))
        return manifests.union_entries(entry_dfs)

    def require_lookups(self) -> None:
        """Fail fast, before any download, if a manifest's required lookup is not configured."""
        if self.protein_manifest and not self.allele_annotation:
            raise ValueError("loading protein studies needs the allele annotation")
        if self.assay_catalog and not self.build_mapping:
            raise ValueError("loading assay studies needs the build mapping")

    def lookups(self, spark: SparkSession, datasets: Sequence[str]) -> Lookups:
        """Read only the lookup tables required by the given datasets."""
        annotation = mapping = None
        if PROTEIN in datasets:
            annotation = read_allele_annotation(spark, self.allele_annotation)
        if ASSAY in datasets:
            mapping = read_build_mapping(spark, self.build_mapping)
        return Lookups(annotation, mapping)


def load_release(
    lake: Lake, release: Release, options: LoadOptions = LoadOptions()
) -> DataFrame:
    """Incrementally load a release and return a report covering every manifest entry."""
    release.require_lookups()
    entries = release.entries(lake.spark)
    read_lookups = partial(release.lookups, lake.spark)
    return load_studies(lake, entries, release.origin, read_lookups, options)


def load_and_split(
    lake: Lake, release: Release, options: LoadOptions = LoadOptions()
) -> tuple[DataFrame, DataFrame]:
    """Load a release, partition it by chromosome, and return the load and split reports.

    The load writes trait studies as flat files, which the split job discovers by listing the lake.
    Given an empty lake and all three manifests, this builds the lake from scratch.
    """
    load_report = load_release(lake, release, options)
    return load_report, split_flat_studies(lake, [TRAIT], options.studies_per_wave)


class AdoptionResult(NamedTuple):
    """Load and split reports, plus each partition's `folder` and `origin` (loaded, moved or kept)."""

    load_report: DataFrame
    split_report: DataFrame
    partitions: DataFrame


def adopt_lake(
    lake: Lake, release: Release, options: LoadOptions = LoadOptions()
) -> AdoptionResult:
    """Adopt an existing lake in place: finish incomplete loads, then partition all flat files."""
    existing_files = freeze(lake.inventory(DATASETS, [SPLIT]).select(FILE_IDENTITY))
    load_report = load_release(lake, release, options)
    split_report = split_flat_studies(lake, DATASETS, options.studies_per_wave)
    folders = {dataset: lake.folders.get(dataset, dataset) for dataset in DATASETS}
    origin = F.when(F.col("is_old"), "kept").when(F.col("status") == WRITTEN, "loaded")
    partitions = (
        lake.inventory(DATASETS, [SPLIT])
        .join(existing_files.withColumn("is_old", F.lit(True)), FILE_IDENTITY, "left")
        .join(load_report.filter(F.col("status") == WRITTEN), list(STUDY_KEY), "left")
        .withColumns({"folder": F.col("dataset"), "origin": origin.otherwise("moved")})
        .replace(folders, subset="folder")
        .select(*PARTITION_KEY, "folder", "origin")
    )
    return AdoptionResult(load_report, split_report, freeze(partitions.distinct()))


class BackfillResult(NamedTuple):
    """The load `report` and the study's partitioned `rows`, with `is_new` flagging backfilled rows."""

    report: DataFrame
    rows: DataFrame


def backfill_study(lake: Lake, release: Release, entry_id: str) -> BackfillResult:
    """Backfill the missing chromosomes of one assay entry, regardless of its folder.

    The standard skip rules apply. Raises `SourceError` if the load reports a failure.
    """
    release.require_lookups()
    spark = lake.spark
    catalog = manifests.read_assay_catalog(spark, release.assay_catalog)
    entry = manifests.assay_entry(catalog, entry_id)
    study_filter = F.col("study").isin(
        [row.study for row in entry.filter("is_first").collect()]
    )
    stored_chromosomes = (
        lake.inventory([ASSAY], [SPLIT]).filter(study_filter).select("chr").distinct()
    )
    stored_flags = broadcast_if_small(
        stored_chromosomes.withColumn("was_stored", F.lit(True))
    )

    report = load_studies(lake, entry, release.origin, partial(release.lookups, spark))
    if failure := report.filter(F.col("status") == FAILED).first():
        raise SourceError(f"{entry_id}: {failure.error}")

    rows = lake.rows(SPLIT, [ASSAY]).filter(study_filter)
    is_new = F.col("chr").isNotNull() & F.col("was_stored").isNull()
    flagged_rows = rows.join(stored_flags, "chr", "left").select(
        *rows.columns, is_new.alias("is_new")
    )
    return BackfillResult(report, flagged_rows)
