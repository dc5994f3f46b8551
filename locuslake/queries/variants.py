"""Queries that catalog variants and their identifiers."""

from pyspark.sql import DataFrame, SparkSession

from locuslake.analysis import catalog
from locuslake.queries.tables import lake_rows, table
from locuslake.workspace import make_unique_path, save_table


def variant_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the table of all variants in the lake."""
    variants_df = catalog.catalog_variants(lake_rows(spark, data_dir))
    output = output or make_unique_path(spark, "variant-catalog")
    return save_table(variants_df.sortWithinPartitions("chr", "pos"), output)


VARIANT_CATALOG_SQL = """
WITH seen AS (
    SELECT *, least(effect_allele, other_allele) AS low_allele,
           greatest(effect_allele, other_allele) AS high_allele
    FROM lake_rows
    WHERE chr IS NOT NULL AND pos IS NOT NULL
      AND effect_allele IS NOT NULL AND other_allele IS NOT NULL
),
usual AS (
    SELECT chr, pos, low_allele, high_allele, snp FROM seen WHERE snp IS NOT NULL
    GROUP BY chr, pos, low_allele, high_allele, snp
    QUALIFY row_number() OVER (PARTITION BY chr, pos, low_allele, high_allele
                               ORDER BY count(DISTINCT (dataset, study)) DESC, snp) = 1
)
SELECT chr, pos, low_allele, high_allele, usual.snp, count(DISTINCT (dataset, study)) AS n_studies,
       count(DISTINCT dataset) AS n_datasets,
       count(DISTINCT (dataset, study)) FILTER (isfinite(mlogp) AND mlogp >= 7.3) AS n_hit_studies,
       max(mlogp) FILTER (isfinite(mlogp)) AS max_mlogp
FROM seen LEFT JOIN usual USING (chr, pos, low_allele, high_allele) GROUP BY ALL
"""


def rsid_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return an index mapping each individual rsID to its sites."""
    index_df = catalog.index_identifiers(lake_rows(spark, data_dir))
    return save_table(
        index_df.sortWithinPartitions("rsid"),
        output or make_unique_path(spark, "rsid-index"),
    )


RSID_INDEX_SQL = """
SELECT rsid, chr, pos, count(DISTINCT (dataset, study)) AS n_studies,
       count(*) OVER (PARTITION BY rsid) AS n_sites
FROM (SELECT *, trim(unnest(string_split(snp, ',')), ' ') AS rsid FROM lake_rows)
WHERE chr IS NOT NULL AND pos IS NOT NULL AND regexp_full_match(rsid, 'rs[0-9]+')
GROUP BY rsid, chr, pos
"""


def rsid_alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rsIDs that publishers list together, assigning one representative per cluster."""
    source_dfs = [
        table(spark, data_dir, name) for name in ("trait_rows", "protein_rows")
    ]
    return catalog.cluster_aliases(source_dfs)


RSID_ALIAS_CLUSTERS_SQL = """
WITH RECURSIVE members AS (
    SELECT DISTINCT rsids, rsid
    FROM (SELECT rsids, trim(unnest(string_split(rsids, ',')), ' ') AS rsid
          FROM (SELECT rsids FROM trait_rows UNION SELECT rsids FROM protein_rows))
    WHERE regexp_full_match(rsid, 'rs[0-9]+')
),
spokes AS (SELECT rsid, min(rsid) OVER (PARTITION BY rsids) AS hub FROM members),
links AS (SELECT rsid AS a, hub AS b FROM spokes UNION SELECT hub, rsid FROM spokes),
reach(rsid, other) AS (
    SELECT rsid, rsid FROM members
    UNION
    SELECT rsid, b FROM reach JOIN links ON other = a
)
SELECT rsid, min(other) AS representative, count(*) AS cluster_size FROM reach GROUP BY rsid
"""


def approx_distinct_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct identifier counts per study, per dataset and for the whole lake."""
    return catalog.distinct_identifiers(lake_rows(spark, data_dir))
