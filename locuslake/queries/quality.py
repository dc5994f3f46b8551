"""Queries that validate and clean the stored associations."""

from pyspark.sql import DataFrame, SparkSession

from locuslake.analysis import quality
from locuslake.analysis.frequency_model import impute_frequencies
from locuslake.operators.variants import aligned_associations, deduplicate
from locuslake.plans.quarantine import validate_and_quarantine
from locuslake.queries.shared_sql import ALIGNED, ORIENTED
from locuslake.queries.tables import lake_rows
from locuslake.workspace import make_unique_path


def partition_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts, position ranges and skew per study and chromosome."""
    return quality.profile_partitions(lake_rows(spark, data_dir))


PARTITION_STATISTICS_SQL = """
SELECT dataset, study, layout, chr, count(*) AS n_rows, count(DISTINCT pos) AS n_positions,
       min(pos) AS min_pos, max(pos) AS max_pos, max(mlogp) FILTER (isfinite(mlogp)) AS max_mlogp,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS row_share
FROM lake_rows GROUP BY dataset, study, layout, chr
"""


def study_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stored study: row count, duplicates, missing values and effect sizes."""
    return quality.profile_studies(lake_rows(spark, data_dir))


STUDY_QUALITY_SUMMARY_SQL = """
SELECT dataset, study, layout, count(*) AS n_rows,
       count(DISTINCT (chr, pos, effect_allele, other_allele)) AS n_variants,
       count(*) FILTER (snp IS NULL OR snp NOT LIKE 'rs%') AS n_not_rs,
       count(*) FILTER (eaf IS NULL) AS n_no_eaf,
       count(*) FILTER (isfinite(eaf) AND eaf BETWEEN 0 AND 1 AND (eaf < 0.01 OR eaf > 0.99))
           AS n_rare,
       count(*) FILTER (length(effect_allele) <> length(other_allele)) AS n_indels,
       count(*) FILTER (pval = 0) AS n_zero_pval,
       avg(abs(beta)) FILTER (isfinite(beta)) AS mean_abs_beta,
       stddev_samp(beta) FILTER (isfinite(beta)) AS sd_beta
FROM lake_rows GROUP BY ALL
"""


def pvalue_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each study's p-values for consistency with `mlogp` and with `beta` and `se`."""
    return quality.check_pvalue_consistency(lake_rows(spark, data_dir))


def allele_frequency_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each study's allele frequencies with the cross-study consensus."""
    return quality.compute_frequency_concordance(lake_rows(spark, data_dir))


ALLELE_FREQUENCY_CONCORDANCE_SQL = f"""
WITH {ORIENTED},
given AS (
    SELECT dataset, study, chr, pos, low_allele, high_allele, min(frequency) AS f
    FROM oriented WHERE frequency IS NOT NULL GROUP BY ALL
),
agreed AS (
    SELECT chr, pos, low_allele, high_allele, median(f) AS consensus
    FROM given GROUP BY ALL HAVING count(*) >= 3
)
SELECT dataset, study, count(*) AS n_compared, avg(abs(f - consensus)) AS mean_gap,
       max(abs(f - consensus)) AS max_gap,
       CASE WHEN min(f) < max(f) AND min(consensus) < max(consensus) THEN corr(f, consensus) END
           AS correlation
FROM given JOIN agreed USING (chr, pos, low_allele, high_allele) GROUP BY dataset, study
"""


def genomic_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each study's genomic inflation factor by allele-frequency band."""
    return quality.compute_inflation_factors(lake_rows(spark, data_dir))


GENOMIC_INFLATION_SQL = """
SELECT dataset, study, band, count(*) AS n_tests, median(z * z) / 0.4549364231 AS inflation
FROM (
    SELECT dataset, study, beta / se AS z,
           unnest(['all', CASE WHEN isfinite(eaf) AND eaf BETWEEN 0.05 AND 0.95 THEN 'common'
                               WHEN isfinite(eaf) AND eaf BETWEEN 0 AND 1 THEN 'rare'
                               ELSE 'unknown' END]) AS band
    FROM lake_rows WHERE isfinite(beta) AND isfinite(se) AND se > 0
)
GROUP BY ALL
"""


def effective_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each study's sample size from the standard errors of its common variants."""
    return quality.estimate_sample_sizes(lake_rows(spark, data_dir))


EFFECTIVE_SAMPLE_SIZE_SQL = """
SELECT dataset, study, count(*) AS n_tests,
       median(1 / (2 * eaf * (1 - eaf) * se * se)) AS sample_size
FROM lake_rows WHERE isfinite(se) AND se > 0 AND isfinite(eaf) AND eaf BETWEEN 0.05 AND 0.95
GROUP BY ALL
"""


def strand_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each study's variants that are palindromic or on the strand fewer studies use."""
    return quality.profile_strand_ambiguity(lake_rows(spark, data_dir))


STRAND_AMBIGUITY_SQL = f"""
WITH {ORIENTED},
complements(alleles, mirrored) AS (
    VALUES ('A/C', 'G/T'), ('G/T', 'A/C'), ('A/G', 'C/T'), ('C/T', 'A/G'),
           ('A/T', 'A/T'), ('C/G', 'C/G')
),
given AS (
    SELECT DISTINCT dataset, study, chr, pos, low_allele || '/' || high_allele AS alleles
    FROM oriented
),
votes AS (SELECT chr, pos, alleles, count(*) AS n FROM given GROUP BY ALL)
SELECT dataset, study, count(*) AS n_variants,
       count(*) FILTER (alleles = mirrored) AS n_palindromic,
       count(*) FILTER (n_against > n) AS n_opposite
FROM given JOIN complements USING (alleles) JOIN votes USING (chr, pos, alleles)
LEFT JOIN votes AS others(chr, pos, mirrored, n_against) USING (chr, pos, mirrored)
GROUP BY ALL
"""


def quarantine_invalid_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a clean table and a quarantine table, and return the quarantined rows."""
    output = output or make_unique_path(spark, "screened")
    return validate_and_quarantine(lake_rows(spark, data_dir), output).quarantined


QUARANTINE_INVALID_ROWS_SQL = """
SELECT dataset, study, layout, snp, chr, pos, effect_allele, other_allele, eaf, beta, se, pval,
       mlogp, file_name,
       concat_ws(',',
           if(chr BETWEEN 1 AND 23, NULL, 'chr'),
           if(pos >= 1, NULL, 'pos'),
           if(regexp_full_match(effect_allele, '[ACGT]+')
              AND regexp_full_match(other_allele, '[ACGT]+')
              AND effect_allele <> other_allele, NULL, 'allele'),
           if(eaf IS NULL OR (isfinite(eaf) AND eaf BETWEEN 0 AND 1), NULL, 'eaf'),
           if(isfinite(beta), NULL, 'beta'),
           if(isfinite(se) AND se > 0, NULL, 'se'),
           if(isfinite(pval) AND pval BETWEEN 0 AND 1, NULL, 'pval'),
           if(isfinite(mlogp) AND mlogp >= 0, NULL, 'mlogp')) AS reasons
FROM lake_rows WHERE reasons <> ''
"""


def deduplicate_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate associations to one row per study and variant."""
    return deduplicate(lake_rows(spark, data_dir))


DEDUPLICATE_ASSOCIATIONS_SQL = """
SELECT dataset, study, snp, chr, pos, effect_allele, other_allele, eaf, beta, se, pval, mlogp,
       count(*) OVER copies AS n_copies
FROM lake_rows
WHERE chr IS NOT NULL AND pos IS NOT NULL AND effect_allele IS NOT NULL AND other_allele IS NOT NULL
WINDOW copies AS (PARTITION BY dataset, study, chr, pos, effect_allele, other_allele)
QUALIFY row_number() OVER (copies ORDER BY if(isfinite(mlogp), mlogp, NULL) DESC NULLS LAST,
                                           se, beta, pval, eaf, snp, mlogp) = 1
"""


def align_alleles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align effect sizes across studies to the same effect allele for each variant."""
    return aligned_associations(lake_rows(spark, data_dir))


ALIGN_ALLELES_SQL = f"WITH {ALIGNED} SELECT * FROM aligned"


def predict_missing_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict minor-allele frequencies from the standard error for missing and held-out rows."""
    return impute_frequencies(lake_rows(spark, data_dir))
