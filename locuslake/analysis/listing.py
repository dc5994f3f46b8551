"""Audits of a keyed lake based on its object listing, such as an object store inventory export.

`objects` has one row per `object_key`, with `size_bytes` and `modified_at`. `prefix` is the lake's
root key prefix.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.functions.naming import OTHER_LAYOUT, base_name, key_parts, object_key
from locuslake.operators.progress import SKIP_FLAT, decide_loads
from locuslake.schema import CHROMOSOMES, FLAT, PARTITION_KEY, SPLIT, STUDY_KEY
from locuslake.sources.manifests import deduplicate_studies


def classify_objects(objects: DataFrame, prefix: str) -> DataFrame:
    """Add `layout`, `dataset`, `study`, `chr` and `base_name`, all parsed from the object key."""
    key = F.col("object_key")
    return objects.withColumns({**key_parts(prefix, key), "base_name": base_name(key)})


def drop_first_object(objects: DataFrame, folder: str) -> DataFrame:
    """Return the objects under `folder` except the first by key, normally the directory marker.

    The minimum key is found by aggregation because an offset would sort the whole listing.
    """
    folder_objects = objects.filter(F.col("object_key").startswith(f"{folder}/"))
    return folder_objects.join(
        folder_objects.agg(F.min("object_key").alias("object_key")),
        "object_key",
        "anti",
    )


def filter_data_objects(objects: DataFrame, prefix: str) -> DataFrame:
    """Classify objects and keep only flat files and partitions."""
    return classify_objects(objects, prefix).filter(F.col("layout") != OTHER_LAYOUT)


def with_flat_keys(entries: DataFrame, prefix: str) -> DataFrame:
    """Add the `flat_key` under which each manifest entry's study would be stored."""
    key = object_key(prefix, F.col("dataset"), F.col("study"), F.lit(None))
    return entries.withColumn("flat_key", key)


def _build_expected_keys(studies: DataFrame, prefix: str) -> DataFrame:
    """Build each study's object keys: one for the flat file and 23 for chromosome partitions."""
    chromosome = F.col("chr")
    return studies.select(
        *STUDY_KEY, F.explode(F.lit([None, *CHROMOSOMES])).alias("chr")
    ).withColumns(
        {
            "layout": F.when(chromosome.isNull(), FLAT).otherwise(SPLIT),
            "object_key": object_key(
                prefix, F.col("dataset"), F.col("study"), chromosome
            ),
        }
    )


def plan_study_loads(entries: DataFrame, objects: DataFrame, prefix: str) -> DataFrame:
    """Return the action the next load would take for each study in the manifests."""
    studies = deduplicate_studies(entries).select(*STUDY_KEY, "src")
    existing_keys = _build_expected_keys(studies, prefix).join(
        objects, "object_key", "semi"
    )
    return decide_loads(studies, existing_keys)


def find_missing_objects(
    entries: DataFrame, objects: DataFrame, prefix: str
) -> DataFrame:
    """Find the partitions that still need a backfill, skipping studies stored as flat files."""
    split_studies = plan_study_loads(entries, objects, prefix).filter(
        F.col("decision") != SKIP_FLAT
    )
    return (
        _build_expected_keys(split_studies, prefix)
        .filter(F.col("layout") == SPLIT)
        .join(objects, "object_key", "anti")
        .select(*PARTITION_KEY, "object_key")
    )


def find_orphaned_objects(
    entries: DataFrame, objects: DataFrame, prefix: str
) -> DataFrame:
    """Find cleanup candidates: unrecognized keys (`stray`) or no manifest entry (`unlisted_study`)."""
    key = F.col("object_key")
    reason = F.when(F.col("layout") == OTHER_LAYOUT, "stray").otherwise(
        "unlisted_study"
    )
    return (
        classify_objects(
            objects.filter(key.startswith(f"{prefix}/") & ~key.endswith("/")), prefix
        )
        .join(entries, list(STUDY_KEY), "anti")
        .select("object_key", reason.alias("reason"), "size_bytes", "modified_at")
    )


def audit_object_contents(
    objects: DataFrame, rows: DataFrame, prefix: str
) -> DataFrame:
    """Reconcile the listing with stored rows, labeling objects `ok`, `no_rows` or `not_listed`.

    Loads only check that an object exists, so an empty object would never be backfilled.
    """
    chromosome = F.when(F.col("layout") == SPLIT, F.col("chr"))
    key = object_key(prefix, F.col("dataset"), F.col("study"), F.col("chr"))
    row_counts = (
        rows.filter((F.col("layout") == FLAT) | chromosome.isNotNull())
        .groupBy(*STUDY_KEY, chromosome.alias("chr"))
        .count()
        .groupBy(key.alias("object_key"))
        .agg(F.sum("count").alias("n_rows"))
    )
    data_objects = filter_data_objects(objects, prefix)
    finding = (
        F.when(F.col("n_rows").isNull(), "no_rows")
        .when(F.col("layout").isNull(), "not_listed")
        .otherwise("ok")
    )
    return data_objects.join(row_counts, "object_key", "full").select(
        "object_key",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        "size_bytes",
        finding.alias("finding"),
    )
