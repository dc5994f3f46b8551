"""Detect corrupt files in the lake and restore the affected partitions from flat files."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locuslake.operators.progress import STUDIES_PER_BATCH, split_into_study_batches
from locuslake.operators.reconcile import compute_fingerprints
from locuslake.plans.commits import commit, recover_interrupted_commits
from locuslake.schema import DATASETS, FLAT, PARTITION_KEY, SPLIT, STUDY_KEY, TRAIT
from locuslake.sources.lake import Lake, filter_active_files
from locuslake.sources.lake_files import footer_row_count, read_files
from locuslake.workspace import freeze, _hint_broadcast_if_small

SOUND = "sound"
RESTORED = "restored"
LOST = "lost"


def inspect_files(files: DataFrame) -> DataFrame:
    """Fully scan the listed files, fingerprint them, and describe any corruption in `damage`.

    Returns one row with a `fingerprint` per decodable `path` and partition, plus one row per file
    without a fingerprint. A file is intact if decoding all its columns yields the row count
    declared in its Parquet footer.
    """
    group_key = ["path", "layout", *PARTITION_KEY]
    rows = read_files(files, skip_damage=True)
    fingerprints = compute_fingerprints(
        rows, F.count("file_name").alias("n_named"), by=group_key
    )
    repartitioned_files = files.repartition(
        files.sparkSession.sparkContext.defaultParallelism
    )
    footer_counts = repartitioned_files.select(
        *group_key, footer_row_count(F.col("path")).alias("declared")
    )
    n_declared, n_decoded = (
        F.sum(name).over(Window.partitionBy("path")) for name in ("declared", "n_rows")
    )
    corruption_reason = F.when(
        n_declared.isNull(), "is cut short or isn't Parquet"
    ).when(
        n_declared != F.coalesce(n_decoded, F.lit(0)),
        "is damaged or has a column of another type",
    )
    return freeze(
        fingerprints.unionByName(footer_counts, True).withColumn(
            "damage", corruption_reason
        )
    )


def repair_partitions(
    lake: Lake,
    datasets: Sequence[str] | None = None,
    studies_per_wave: int = STUDIES_PER_BATCH,
) -> DataFrame:
    """Fully scan each partition, repair it where possible, and report its `status` and `damage`.

    A corrupt partition is `restored` if its study has an intact flat file with rows for that
    chromosome. Those rows overwrite the partition, discarding any later upserts. Otherwise it is
    `lost`: its files stay in place but are treated as missing, so the next load fetches it again.
    Intact (`sound`) partitions and flat files are never modified.
    """
    recover_interrupted_commits(lake, datasets or DATASETS)
    files = freeze(lake.listing(datasets))
    n_studies = files.select(*STUDY_KEY).distinct().count()
    reports = [
        _repair_batch(lake, batch)
        for batch in split_into_study_batches(files, n_studies, studies_per_wave)
    ]
    return reduce(DataFrame.unionByName, reports)


def _find_corruption_by_partition(split_files: DataFrame) -> DataFrame:
    file_stats = inspect_files(filter_active_files(split_files))
    return freeze(
        file_stats.groupBy(*PARTITION_KEY).agg(F.min("damage").alias("damage"))
    )


def _repair_batch(lake: Lake, files: DataFrame) -> DataFrame:
    split_files = files.filter((F.col("layout") == SPLIT) & F.col("chr").isNotNull())
    partitions = _find_corruption_by_partition(split_files)
    suspect_partitions = partitions.filter("damage IS NOT NULL")
    if suspect_partitions.isEmpty():
        return partitions.select(*PARTITION_KEY, F.lit(SOUND).alias("status"), "damage")
    # A transient read error looks like corruption, so confirm with a second read before overwriting.
    rechecked = _find_corruption_by_partition(
        split_files.join(suspect_partitions, list(PARTITION_KEY), "semi")
    )
    partitions = partitions.drop("damage").join(rechecked, list(PARTITION_KEY), "left")
    corrupt_partitions = rechecked.filter("damage IS NOT NULL").select(*PARTITION_KEY)

    flat_files = filter_active_files(files.filter(F.col("layout") == FLAT)).join(
        corrupt_partitions, list(STUDY_KEY), "semi"
    )
    n_faults = F.count("damage").over(Window.partitionBy(*STUDY_KEY))
    intact_sources = (
        inspect_files(flat_files)
        .withColumn("n_faults", n_faults)
        .filter("n_faults = 0")
    )
    restorable = _hint_broadcast_if_small(
        freeze(corrupt_partitions.join(intact_sources, list(PARTITION_KEY), "semi"))
    )
    if datasets := [
        row.dataset for row in restorable.select("dataset").distinct().collect()
    ]:
        rows = read_files(flat_files.join(restorable, list(STUDY_KEY), "semi")).drop(
            "path"
        )
        provenance = F.when(F.col("dataset") == TRAIT, F.col("study")).otherwise(
            F.col("file_name")
        )
        rows = rows.join(restorable, list(PARTITION_KEY), "semi").withColumn(
            "file_name", provenance
        )
        commit(lake, rows, dict.fromkeys(datasets, SPLIT))
    unrecoverable = corrupt_partitions.join(restorable, list(PARTITION_KEY), "anti")
    if not unrecoverable.isEmpty():
        lake.mark_void(split_files.join(unrecoverable, list(PARTITION_KEY), "semi"))

    restored = restorable.withColumn("status", F.lit(RESTORED))
    status = F.when(F.col("damage").isNull(), SOUND).otherwise(
        F.coalesce("status", F.lit(LOST))
    )
    return partitions.join(restored, list(PARTITION_KEY), "left").select(
        *PARTITION_KEY, status.alias("status"), "damage"
    )
