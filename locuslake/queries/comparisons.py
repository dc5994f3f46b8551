"""Queries that compare and combine studies."""

from pyspark.sql import DataFrame, SparkSession

from locuslake.analysis import cross_study, fine_mapping, similarity
from locuslake.queries.shared_sql import ALIGNED, ENTRIES
from locuslake.queries.tables import lake_rows, protein_level_entries, table


def cross_platform_replication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a protein's associations from one publisher replicate in the other's data."""
    entries = protein_level_entries(spark, data_dir)
    return cross_study.compute_platform_replication(lake_rows(spark, data_dir), entries)


CROSS_PLATFORM_REPLICATION_SQL = f"""
WITH {ALIGNED}, {ENTRIES},
measured AS (SELECT *, b / se AS z FROM aligned JOIN studies USING (dataset, study))
SELECT p.study AS protein_study, a.study AS assay_study, gene, count(*) AS n_shared,
       count(*) FILTER (abs(p.z) >= 5.4513) AS n_hits,
       count(*) FILTER (abs(p.z) >= 5.4513 AND sign(p.b) = sign(a.b)) AS n_same_sign,
       count(*) FILTER (abs(p.z) >= 5.4513 AND sign(p.b) = sign(a.b) AND abs(a.z) >= 1.95996)
           AS n_replicated
FROM measured p JOIN measured a USING (gene, chr, pos, low_allele, high_allele)
WHERE p.dataset = 'protein' AND a.dataset = 'assay' GROUP BY ALL
"""


def meta_analysis_by_gene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a per-variant meta-analysis across all studies of each gene's protein."""
    entries = protein_level_entries(spark, data_dir)
    return cross_study.meta_analyze_by_gene(lake_rows(spark, data_dir), entries)


META_ANALYSIS_BY_GENE_SQL = f"""
WITH {ALIGNED}, {ENTRIES},
weighted AS (
    SELECT *, 1 / (se * se) AS w, sum(w * b) OVER pool / sum(w) OVER pool AS pooled
    FROM aligned JOIN studies USING (dataset, study) WHERE gene IS NOT NULL
    WINDOW pool AS (PARTITION BY gene, chr, pos, low_allele, high_allele)
),
pools AS (
    SELECT gene, chr, pos, low_allele, high_allele, count(*) AS n_studies,
           max(pooled) AS pooled_beta, 1 / sqrt(sum(w)) AS pooled_se,
           sum(w * (b - pooled) ** 2) AS q
    FROM weighted GROUP BY ALL HAVING count(*) >= 2
)
SELECT * EXCLUDE q, if(q < 0.0001, 0, q) AS heterogeneity FROM pools
"""


def mendelian_randomization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each protein's effect on each trait, using its lead variant per chromosome."""
    return cross_study.estimate_causal_effects(lake_rows(spark, data_dir))


MENDELIAN_RANDOMIZATION_SQL = f"""
WITH {ALIGNED},
instruments AS (
    SELECT * FROM aligned WHERE dataset IN ('protein', 'assay') AND abs(b / se) >= 5.4513
    QUALIFY row_number() OVER (PARTITION BY dataset, study, chr
                               ORDER BY abs(b / se) DESC, pos, low_allele, high_allele) = 1
),
points AS (
    SELECT i.dataset, i.study, t.study AS trait_study, i.b AS x, t.b AS y, 1 / (t.se * t.se) AS w,
           sum(w * x * y) OVER pair / sum(w * x * x) OVER pair AS slope
    FROM instruments i JOIN aligned t USING (chr, pos, low_allele, high_allele)
    WHERE t.dataset = 'trait' WINDOW pair AS (PARTITION BY i.dataset, i.study, t.study)
),
fits AS (
    SELECT dataset, study, trait_study, count(*) AS n_instruments, max(slope) AS estimate,
           1 / sqrt(sum(w * x * x)) AS estimate_se, sum(w * (y - slope * x) ** 2) AS q
    FROM points GROUP BY ALL
)
SELECT * EXCLUDE q, if(q < 0.0001, 0, q) AS heterogeneity FROM fits
"""

_CIS_WEIGHTS = f"""
{ALIGNED}, {ENTRIES},
weighted AS (
    SELECT *, 0.0225 / (0.0225 + se * se) AS r, ln(1 - r) / 2 + r * (b / se) ** 2 / 2 AS lw
    FROM aligned
),
cis AS (
    SELECT * FROM weighted JOIN studies USING (dataset, study) JOIN gene_regions USING (gene, chr)
    WHERE pos BETWEEN start_pos - 500000 AND end_pos + 500000
)
"""


def credible_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 95% credible set of variants in the cis region of each protein's gene."""
    entries = protein_level_entries(spark, data_dir)
    genes = table(spark, data_dir, "gene_regions")
    return fine_mapping.find_credible_sets(lake_rows(spark, data_dir), entries, genes)


CREDIBLE_SETS_SQL = f"""
WITH {_CIS_WEIGHTS},
scaled AS (SELECT *, exp(lw - max(lw) OVER (PARTITION BY dataset, study)) AS w FROM cis),
shares AS (SELECT *, w / sum(w) OVER (PARTITION BY dataset, study) AS probability FROM scaled)
SELECT dataset, study, (row_number() OVER best_first)::INT AS set_rank, gene, chr, pos,
       low_allele, high_allele, probability
FROM shares
WINDOW best_first AS (PARTITION BY dataset, study
                      ORDER BY probability DESC, pos, low_allele, high_allele)
QUALIFY sum(probability) OVER best_first - probability < 0.95
"""


def colocalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of a shared causal cis variant for each protein-trait pair."""
    entries = protein_level_entries(spark, data_dir)
    genes = table(spark, data_dir, "gene_regions")
    return fine_mapping.compute_colocalization(
        lake_rows(spark, data_dir), entries, genes
    )


COLOCALIZATION_SQL = f"""
WITH {_CIS_WEIGHTS},
shared AS (
    SELECT c.dataset, c.study, t.study AS trait_study, gene, c.lw AS x, t.lw AS y,
           max(x) OVER pair AS top_x, max(y) OVER pair AS top_y, max(x + y) OVER pair AS top_xy
    FROM cis c JOIN weighted t USING (chr, pos, low_allele, high_allele)
    WHERE t.dataset = 'trait' WINDOW pair AS (PARTITION BY c.dataset, c.study, t.study)
),
logs AS (
    SELECT dataset, study, trait_study, gene, count(*) AS n_variants,
           max(x) + ln(sum(exp(x - top_x))) AS p, max(y) + ln(sum(exp(y - top_y))) AS t,
           max(x + y) + ln(sum(exp(x + y - top_xy))) AS s
    FROM shared GROUP BY ALL
),
posteriors AS (
    SELECT *, greatest(0, p, t, p + t) AS m,
           1e-5 * exp(s - m) / (exp(-m) + 1e-4 * (exp(p - m) + exp(t - m))
                                + 1e-8 * (exp(p + t - m) - exp(s - m)) + 1e-5 * exp(s - m)) AS h
    FROM logs
)
SELECT dataset, study, trait_study, gene, n_variants, if(h < 1e-9, 0, h) AS shared_probability
FROM posteriors
"""


def study_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sample overlap between studies by correlating z-scores of non-significant variants."""
    return similarity.compute_null_correlations(lake_rows(spark, data_dir))


STUDY_CORRELATION_SQL = f"""
WITH {ALIGNED},
quiet AS (SELECT *, b / se AS z FROM aligned WHERE abs(b / se) < 1.95996)
SELECT x.dataset AS dataset_a, x.study AS study_a, y.dataset AS dataset_b, y.study AS study_b,
       count(*) AS n_shared,
       CASE WHEN min(x.z) < max(x.z) AND min(y.z) < max(y.z) THEN corr(x.z, y.z) END AS correlation
FROM quiet x JOIN quiet y USING (chr, pos, low_allele, high_allele)
WHERE (x.dataset, x.study) < (y.dataset, y.study) GROUP BY ALL HAVING count(*) >= 3
"""


def approx_study_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the variant identifier overlap for every pair of studies."""
    return similarity.identifier_overlap(lake_rows(spark, data_dir))


def study_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three SVD components of the studies' association profiles."""
    return similarity.compute_truncated_svd(lake_rows(spark, data_dir))
