"""Catalogs of the variants and variant identifiers stored in the lake."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from locuslake.functions.identifiers import rs_identifiers
from locuslake.functions.numbers import finite, is_significant
from locuslake.operators.components import connected_components
from locuslake.operators.sketches import estimated_distinct, min_hash_sketch
from locuslake.operators.variants import position_first, filter_variant_rows
from locuslake.schema import POSITION_KEY, STUDY_KEY, VARIANT_KEY
from locuslake.workspace import materialize

DISTINCT_BUCKETS = 1 << 14

_POSITION_BUCKETS_PER_PARTITION = 8


def catalog_variants(rows: DataFrame) -> DataFrame:
    """Return each variant's most common identifier and its total and significant study counts.

    Most variants are aggregated with a single shuffle. Skewed keys would overload a task that
    way, so they use a multi-stage aggregation instead.
    """
    variant_rows = filter_variant_rows(rows)
    is_skewed = _is_crowded(variant_rows)
    return _catalog_at_once(variant_rows.filter(~is_skewed)).union(
        _catalog_with_staged_aggregation(variant_rows.filter(is_skewed))
    )


def _is_crowded(seen: DataFrame) -> Column:
    """Flag skewed rows, whose position hashes to a bucket more than twice the average size.

    Bucket counts alone detect every position with over a quarter of a shuffle partition's rows.
    """
    n_partitions = int(seen.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = n_partitions * _POSITION_BUCKETS_PER_PARTITION
    bucket = F.pmod(F.xxhash64(*POSITION_KEY), F.lit(n_buckets))
    bucket_sizes = dict(seen.groupBy(bucket).count().collect())
    mean_size = sum(bucket_sizes.values()) / n_buckets
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > 2 * mean_size]
    )


def _catalog_at_once(seen: DataFrame) -> DataFrame:
    """Build the catalog with a single shuffle and sort.

    Within a variant, each dataset, study and (study, identifier) pair counts only on its first row.
    """
    variant_key = position_first(*VARIANT_KEY)
    study_window = Window.partitionBy(*variant_key, *STUDY_KEY).orderBy("snp")
    variant_window = Window.partitionBy(*variant_key).orderBy(*STUDY_KEY, "snp")
    full_frame = Window.unboundedPreceding, Window.unboundedFollowing
    has_study_key = F.col("dataset").isNotNull() & F.col("study").isNotNull()
    study_columns = {
        "opens_study": F.row_number().over(study_window) == 1,
        "study_mlogp": F.max(finite("mlogp")).over(
            study_window.rowsBetween(*full_frame)
        ),
        "vote": F.when(has_study_key, _null_if_same_as_previous("snp", study_window)),
    }
    variant_columns = {
        "new_dataset": _null_if_same_as_previous("dataset", variant_window),
        "most_voted": F.mode("vote", deterministic=True).over(
            variant_window.rowsBetween(*full_frame)
        ),
    }
    return (
        seen.repartition(*variant_key)
        .withColumns(study_columns)
        .withColumns(variant_columns)
        .groupBy(variant_key)
        .agg(
            F.coalesce(F.min("most_voted"), F.min("snp")).alias("snp"),
            F.count_if("opens_study").alias("n_studies"),
            F.count("new_dataset").alias("n_datasets"),
            F.count_if(F.col("opens_study") & is_significant("study_mlogp")).alias(
                "n_hit_studies"
            ),
            F.max("study_mlogp").alias("max_mlogp"),
        )
        .select(
            *VARIANT_KEY, "snp", "n_studies", "n_datasets", "n_hit_studies", "max_mlogp"
        )
    )


def _null_if_same_as_previous(column: str, window: WindowSpec) -> Column:
    """Return the column's value, or null if it equals the previous row's value."""
    return F.when(~F.lag(column).over(window).eqNullSafe(F.col(column)), F.col(column))


def _catalog_with_staged_aggregation(seen: DataFrame) -> DataFrame:
    """Build the catalog with a multi-stage aggregation that tolerates skew.

    This shuffles far more, but map-side combining means no task receives all of a variant's rows.
    """
    variant_stats = (
        seen.groupBy(*VARIANT_KEY, *STUDY_KEY)
        .agg(F.max(finite("mlogp")).alias("mlogp"))
        .groupBy(position_first(*VARIANT_KEY))
        .agg(
            F.count("*").alias("n_studies"),
            F.count_distinct("dataset").alias("n_datasets"),
            F.count_if(is_significant()).alias("n_hit_studies"),
            F.max("mlogp").alias("max_mlogp"),
        )
    )
    top_identifiers = (
        seen.filter(F.col("snp").isNotNull())
        .groupBy(*VARIANT_KEY, "snp")
        .agg(F.count_distinct(*STUDY_KEY).alias("votes"))
        .groupBy(position_first(*VARIANT_KEY))
        .agg(F.min(F.struct(-F.col("votes"), "snp"))["snp"].alias("snp"))
    )
    return variant_stats.join(
        top_identifiers, position_first(*VARIANT_KEY), "left"
    ).select(
        *VARIANT_KEY, "snp", "n_studies", "n_datasets", "n_hit_studies", "max_mlogp"
    )


def index_identifiers(rows: DataFrame) -> DataFrame:
    """Return one row per rsID and site, with the number of studies that report the pair.

    `n_sites` greater than 1 indicates an rsID that maps to multiple sites.
    """
    sites = materialize(
        rows.filter(F.col("chr").isNotNull() & F.col("pos").isNotNull())
        .select(
            F.explode(rs_identifiers(F.col("snp"))).alias("rsid"),
            *POSITION_KEY,
            *STUDY_KEY
        )
        .groupBy("rsid", *POSITION_KEY)
        .agg(F.count_distinct(*STUDY_KEY).alias("n_studies"))
    )
    return sites.join(sites.groupBy("rsid").agg(F.count("*").alias("n_sites")), "rsid")


def cluster_aliases(deliveries: Sequence[DataFrame]) -> DataFrame:
    """Cluster identifiers that co-occur in `rsids` values, directly or transitively.

    Each identifier gets one edge to the smallest identifier in its list, avoiding all-pairs edges.
    """
    rsid_lists = reduce(
        DataFrame.union, (df.select("rsids") for df in deliveries)
    ).distinct()
    edges = materialize(
        rsid_lists.select(rs_identifiers(F.col("rsids")).alias("identifiers"))
        .select("identifiers", F.array_min("identifiers").alias("least"))
        .select(F.explode("identifiers").alias("rsid"), "least")
    )
    components = connected_components(edges).toDF("rsid", "representative")
    cluster_sizes = components.groupBy("representative").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    clustered = components.join(cluster_sizes, "representative").unionByName(
        cluster_sizes.withColumn("rsid", F.col("representative"))
    )
    return (
        edges.select("rsid")
        .distinct()
        .join(clustered, "rsid", "left")
        .select(
            "rsid",
            F.coalesce("representative", "rsid").alias("representative"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


def distinct_identifiers(rows: DataFrame, buckets: int = DISTINCT_BUCKETS) -> DataFrame:
    """Estimate the distinct count of `snp` per study, per dataset and across the lake.

    The input is scanned once; coarser grains are computed by merging the per-study sketches.
    """
    grouping_level = F.grouping("dataset") + F.grouping("study")
    grain = F.get(F.lit(["study", "dataset", "lake"]), grouping_level)
    return (
        min_hash_sketch(rows, STUDY_KEY, "snp", buckets)
        .groupingSets(
            [("bucket", *STUDY_KEY), ("bucket", "dataset"), ("bucket",)],
            "bucket",
            *STUDY_KEY
        )
        .agg(
            grain.alias("grain"),
            F.min("least_hash").alias("least_hash"),
            F.sum("n_rows").alias("n_rows"),
        )
        .groupBy("grain", *STUDY_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"), estimated_distinct(buckets).alias("n_snps")
        )
        .fillna("*", list(STUDY_KEY))
    )
