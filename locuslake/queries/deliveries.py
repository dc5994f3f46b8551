"""Queries on raw publisher data and its lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locuslake.analysis import deliveries
from locuslake.operators import harmonize
from locuslake.plans import release
from locuslake.queries.shared_sql import ENTRIES, HARMONIZED, PARSED_PROTEINS
from locuslake.queries.tables import lake_rows, lookups, table
from locuslake.schema import SPLIT, TRAIT
from locuslake.sources.lookups import preview


def _harmonized_sql(dataset: str) -> str:
    return f"WITH {HARMONIZED} SELECT * EXCLUDE dataset FROM harmonized WHERE dataset = '{dataset}'"


def harmonize_trait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw trait rows that have an rsID to the standard schema."""
    return harmonize.harmonize_trait_rows(table(spark, data_dir, "trait_rows"))


HARMONIZE_TRAIT_SQL = _harmonized_sql("trait")


def harmonize_protein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw protein rows to the standard schema, excluding files with an invalid chromosome."""
    rows = harmonize.drop_bad_chromosome_files(table(spark, data_dir, "protein_rows"))
    return harmonize.harmonize_protein_rows(
        rows, table(spark, data_dir, "allele_annotation")
    )


HARMONIZE_PROTEIN_SQL = _harmonized_sql("protein")


def harmonize_assay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered assay rows in the standard columns, identified and placed by the build mapping."""
    rows = table(spark, data_dir, "assay_rows")
    return harmonize.harmonize_assay_rows(rows, table(spark, data_dir, "build_mapping"))


HARMONIZE_ASSAY_SQL = _harmonized_sql("assay")


def harmonize_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped or added by harmonization for each source file."""
    return deliveries.summarize_attrition(
        table(spark, data_dir, "trait_rows"),
        table(spark, data_dir, "protein_rows"),
        table(spark, data_dir, "assay_rows"),
        lookups(spark, data_dir),
    )


HARMONIZE_ATTRITION_SQL = f"""
WITH {PARSED_PROTEINS},
yields AS (
    SELECT 'trait' AS dataset, src, chrom AS chr, false AS is_bad,
           CASE WHEN rsids LIKE 'rs%' THEN 1 ELSE 0 END AS k
    FROM trait_rows
    UNION ALL
    SELECT 'protein', src, chr, is_bad,
           CASE WHEN rsids LIKE 'rs%' THEN greatest(1, (
               SELECT count(*) FROM allele_annotation a WHERE a.variant_name = p.variant_name
           )) ELSE 0 END
    FROM parsed_proteins p
    UNION ALL
    SELECT 'assay', src, chrom, false,
           (SELECT count(rsid) FROM build_mapping m WHERE m.variant_id = r.variant_id)
    FROM assay_rows r
)
SELECT dataset, src, count(*) AS rows_in, count(*) FILTER (k = 0) AS rows_no_id,
       sum(greatest(k - 1, 0))::BIGINT AS rows_added,
       sum(CASE WHEN chr IS NULL THEN k ELSE 0 END)::BIGINT AS rows_no_chr,
       rows_in - rows_no_id + rows_added - rows_no_chr AS rows_out,
       bool_or(is_bad) AS has_bad_chr
FROM yields GROUP BY dataset, src
"""


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lookup match counts and the match rate for each source file."""
    proteins = table(spark, data_dir, "protein_rows")
    assays = table(spark, data_dir, "assay_rows")
    return deliveries.summarize_lookup_coverage(
        proteins, assays, lookups(spark, data_dir)
    )


LOOKUP_COVERAGE_SQL = """
WITH probes AS (
    SELECT 'protein' AS dataset, src, variant_name AS k FROM protein_rows
    UNION ALL SELECT 'assay', src, variant_id FROM assay_rows
),
known AS (
    SELECT 'protein' AS dataset, variant_name AS k, count(*) AS n,
           count(effect_allele_freq) AS valued
    FROM allele_annotation GROUP BY ALL
    UNION ALL SELECT 'assay', variant_id, count(*), count(rsid) FROM build_mapping GROUP BY ALL
)
SELECT dataset, src, count(*) AS n_rows, count(*) FILTER (k IS NULL) AS n_null_key,
       count(k) FILTER (n IS NULL) AS n_unmatched, count(*) FILTER (n = 1) AS n_single,
       count(*) FILTER (n > 1) AS n_multiple, count(*) FILTER (valued = 0) AS n_no_value,
       count(n) / count(*) AS match_rate
FROM probes LEFT JOIN known USING (dataset, k) GROUP BY dataset, src
"""


def lookup_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lookup keys and report whether their values conflict."""
    proteins = table(spark, data_dir, "protein_rows")
    assays = table(spark, data_dir, "assay_rows")
    return deliveries.find_key_conflicts(proteins, assays, lookups(spark, data_dir))


LOOKUP_KEY_CONFLICTS_SQL = """
SELECT 'allele_annotation' AS lookup_name, variant_name AS lookup_key, count(*) AS n_entries,
       count(DISTINCT [effect_allele_freq]) AS n_values,
       (SELECT count(*) FROM protein_rows r WHERE r.variant_name = a.variant_name) AS rows_affected
FROM allele_annotation a WHERE variant_name IS NOT NULL GROUP BY variant_name HAVING count(*) > 1
UNION ALL
SELECT 'build_mapping', variant_id, count(*), count(DISTINCT (rsid, pos38)),
       (SELECT count(*) FROM assay_rows r WHERE r.variant_id = m.variant_id)
FROM build_mapping m WHERE variant_id IS NOT NULL GROUP BY variant_id HAVING count(*) > 1
"""


def preview_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five rows of the build mapping."""
    return preview(
        table(spark, data_dir, "build_mapping").select("variant_id", "rsid", "pos38")
    )


PREVIEW_LOOKUP_SQL = """
SELECT variant_id, rsid, pos38 FROM build_mapping ORDER BY ALL NULLS LAST LIMIT 5
"""


def diff_trait_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the delivered trait release against the stored one, per partition."""
    manifest = table(spark, data_dir, "trait_manifest")
    rows = table(spark, data_dir, "trait_rows")
    is_stored_trait = (F.col("dataset") == TRAIT) & (F.col("layout") == SPLIT)
    stored = lake_rows(spark, data_dir).filter(is_stored_trait)
    return release.diff_release(release.delivered_traits(manifest, rows), stored)


DIFF_TRAIT_RELEASE_SQL = f"""
WITH {ENTRIES}, {HARMONIZED},
both_sides AS (
    SELECT *, true AS is_new FROM harmonized JOIN studies USING (dataset, src)
    UNION ALL BY NAME
    SELECT *, false AS is_new FROM lake_rows WHERE layout = 'split'
),
variants AS (
    SELECT study, chr,
           list_sort(list(DISTINCT (snp, eaf, beta, se, pval, mlogp)) FILTER (is_new)) AS delivered,
           list_sort(list(DISTINCT (snp, eaf, beta, se, pval, mlogp)) FILTER (NOT is_new)) AS kept
    FROM both_sides WHERE dataset = 'trait' AND chr IS NOT NULL
    GROUP BY study, chr, pos, effect_allele, other_allele
)
SELECT study, chr, count(*) FILTER (kept IS NULL) AS n_added,
       count(*) FILTER (delivered IS NULL) AS n_removed,
       count(*) FILTER (delivered <> kept) AS n_changed,
       count(*) FILTER (delivered = kept) AS n_same
FROM variants GROUP BY ALL
"""
