"""Queries on the manifests and the object store listing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locuslake.analysis import listing
from locuslake.functions.naming import download_name
from locuslake.operators.progress import compute_completeness
from locuslake.queries.shared_sql import ENTRIES, OBJECTS
from locuslake.queries.tables import LAKE_PREFIX, all_entries, lake_rows, table
from locuslake.schema import PARTITION_KEY, TRAIT
from locuslake.sources.manifests import first_lines

TRIAL_LINES = 2


def _read_lake_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "lake_objects")


def limit_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first entries of the trait manifest for a trial load."""
    manifest_df = first_lines(table(spark, data_dir, "trait_manifest"), TRIAL_LINES)
    file_name = download_name(F.col("path_https"))
    return manifest_df.select("line_no", "path_https", file_name.alias("download_name"))


LIMIT_MANIFEST_SQL = r"""
SELECT line_no, path_https, nullif(regexp_extract(path_https, '[^/]+\.gz$'), '') AS download_name
FROM trait_manifest ORDER BY line_no LIMIT 2
"""


def offset_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trait dataset's objects, skipping the first key (normally the folder marker)."""
    objects_df = listing.drop_first_object(
        _read_lake_objects(spark, data_dir), f"{LAKE_PREFIX}/{TRAIT}"
    )
    return objects_df.select("object_key", "size_bytes")


OFFSET_LISTING_SQL = """
SELECT object_key, size_bytes FROM lake_objects
WHERE starts_with(object_key, 'lake/trait/') ORDER BY object_key OFFSET 1
"""


def parse_lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listed object as a flat file, a partition or other."""
    objects_df = listing.classify_objects(
        _read_lake_objects(spark, data_dir), LAKE_PREFIX
    )
    return objects_df.select(
        "object_key", "layout", *PARTITION_KEY, "base_name", "size_bytes"
    )


PARSE_LAKE_INVENTORY_SQL = f"""
WITH {OBJECTS}
SELECT object_key, layout, dataset, study, chr, string_split(object_key, '/')[-1] AS base_name,
       size_bytes
FROM objects
"""


def study_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stored study has all 23 chromosomes, and which are missing."""
    return compute_completeness(
        listing.filter_data_objects(_read_lake_objects(spark, data_dir), LAKE_PREFIX)
    )


STUDY_COMPLETENESS_SQL = f"""
WITH {OBJECTS},
found AS (
    SELECT dataset, study, bool_or(layout = 'flat') AS has_flat,
           count(*) FILTER (chr <= 23) AS n_stored, list(coalesce(chr, 0)) AS numbers,
           sum(size_bytes)::BIGINT AS total_bytes
    FROM objects WHERE layout <> 'other' GROUP BY ALL
)
SELECT dataset, study, has_flat, n_stored,
       (SELECT coalesce(string_agg(n, ',' ORDER BY n), '') FROM range(1, 24) t(n)
        WHERE NOT list_contains(numbers, n)) AS missing_chrs,
       n_stored = 23 AS is_complete, total_bytes
FROM found
"""


def plan_pending_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine from the object listing alone which studies the next run loads or skips."""
    entries_df = all_entries(spark, data_dir)
    return listing.plan_study_loads(
        entries_df, _read_lake_objects(spark, data_dir), LAKE_PREFIX
    )


_WANTED_KEYS = """
wanted AS (
    SELECT dataset, study, src, n::INT AS chr,
           concat('lake/', dataset, '/chr', n, '/', study, '.parquet') AS object_key,
           concat('lake/', dataset, '/', study, '.parquet')
               IN (SELECT o.object_key FROM lake_objects o) AS has_flat
    FROM (SELECT *, unnest(range(1, 24)) AS n FROM studies)
)
"""

PLAN_PENDING_STUDIES_SQL = f"""
WITH {ENTRIES}, {_WANTED_KEYS}
SELECT dataset, study, src, count(size_bytes) AS n_stored,
       CASE WHEN has_flat THEN 'skip_flat'
            WHEN n_stored = 23 AND dataset <> 'trait' THEN 'skip_complete'
            ELSE 'load' END AS decision
FROM wanted LEFT JOIN lake_objects USING (object_key) GROUP BY dataset, study, src, has_flat
"""


def missing_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object keys that a backfill still needs to write."""
    entries_df = all_entries(spark, data_dir)
    return listing.find_missing_objects(
        entries_df, _read_lake_objects(spark, data_dir), LAKE_PREFIX
    )


MISSING_PARTITION_KEYS_SQL = f"""
WITH {ENTRIES}, {_WANTED_KEYS}
SELECT dataset, study, chr, object_key
FROM wanted ANTI JOIN lake_objects USING (object_key) WHERE NOT has_flat
"""


def orphan_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lake objects that have no matching manifest entry."""
    return listing.find_orphaned_objects(
        all_entries(spark, data_dir), _read_lake_objects(spark, data_dir), LAKE_PREFIX
    )


ORPHAN_OBJECTS_SQL = f"""
WITH {ENTRIES}, {OBJECTS}
SELECT object_key, CASE WHEN layout = 'other' THEN 'stray' ELSE 'unlisted_study' END AS reason,
       size_bytes, modified_at
FROM objects ANTI JOIN studies USING (dataset, study)
WHERE starts_with(object_key, 'lake/') AND NOT ends_with(object_key, '/')
"""


def listing_content_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the object listing with the stored rows, flagging empty and unlisted objects."""
    return listing.audit_object_contents(
        _read_lake_objects(spark, data_dir), lake_rows(spark, data_dir), LAKE_PREFIX
    )


LISTING_CONTENT_AUDIT_SQL = f"""
WITH {OBJECTS},
held AS (
    SELECT concat('lake/', dataset, CASE WHEN layout = 'split' THEN '/chr' || chr END,
                  '/', study, '.parquet') AS object_key,
           count(*) AS n
    FROM lake_rows WHERE layout = 'flat' OR (layout = 'split' AND chr IS NOT NULL) GROUP BY ALL
)
SELECT object_key, coalesce(n, 0) AS n_rows, size_bytes,
       CASE WHEN n IS NULL THEN 'no_rows' WHEN size_bytes IS NULL THEN 'not_listed' ELSE 'ok' END
           AS finding
FROM (FROM objects WHERE layout <> 'other') FULL JOIN held USING (object_key)
"""
