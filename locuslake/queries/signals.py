"""Association signal queries: significant hits, their genomic context, and plot data."""

from pyspark.sql import DataFrame, SparkSession

from locuslake.analysis import genes, plots, signals
from locuslake.analysis.mixture import fit_mixtures
from locuslake.queries.shared_sql import ENTRIES, SITES
from locuslake.queries.tables import lake_rows, protein_level_entries, table
from locuslake.workspace import make_unique_path, save_table

_SITE_SUMMARY = """
count(*) AS n_sites, count(*) FILTER (mlogp >= 7.3) AS n_hits, max(mlogp) AS best_mlogp,
first(pos ORDER BY mlogp DESC, pos) AS best_pos
"""


def significant_associations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the table of all genome-wide significant associations."""
    significant_df = signals.filter_significant(lake_rows(spark, data_dir))
    output = output or make_unique_path(spark, "significant")
    return save_table(significant_df.sortWithinPartitions("chr", "pos"), output)


SIGNIFICANT_ASSOCIATIONS_SQL = """
SELECT DISTINCT dataset, study, snp, chr, pos, effect_allele, other_allele, eaf, beta, se, pval,
       mlogp, CASE WHEN isfinite(beta) AND isfinite(se) AND se > 0 THEN beta / se END AS z
FROM lake_rows WHERE isfinite(mlogp) AND mlogp >= 7.3
"""


def top_hits_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's ten most strongly associated sites."""
    return signals.get_top_sites(lake_rows(spark, data_dir))


TOP_HITS_PER_STUDY_SQL = f"""
WITH {SITES}
SELECT dataset, study,
       (row_number() OVER (PARTITION BY dataset, study ORDER BY mlogp DESC, chr, pos))::INT
           AS hit_rank,
       chr, pos, min(snp) AS snp, mlogp
FROM sites JOIN lake_rows USING (dataset, study, chr, pos, mlogp)
GROUP BY dataset, study, chr, pos, mlogp QUALIFY hit_rank <= 10
"""


def fdr_q_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each study's p-values for the false discovery rate."""
    return signals.compute_q_values(lake_rows(spark, data_dir))


FDR_Q_VALUES_SQL = """
WITH tests AS (
    SELECT dataset, study, chr, pos, effect_allele, other_allele, min(pval) AS pval
    FROM lake_rows
    WHERE chr IS NOT NULL AND pos IS NOT NULL AND effect_allele IS NOT NULL
      AND other_allele IS NOT NULL AND isfinite(pval) AND pval BETWEEN 0 AND 1
    GROUP BY ALL
),
adjusted AS (
    SELECT *, pval * count(*) OVER (PARTITION BY dataset, study)
                   / count(*) OVER (PARTITION BY dataset, study ORDER BY pval) AS ratio
    FROM tests
)
SELECT * EXCLUDE ratio, min(ratio) OVER (PARTITION BY dataset, study ORDER BY pval DESC) AS q_value
FROM adjusted
"""


def clump_lead_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clump each study's hits by distance and return the lead site and summary of each clump."""
    return signals.find_lead_sites(lake_rows(spark, data_dir))


CLUMP_LEAD_VARIANTS_SQL = f"""
WITH RECURSIVE {SITES},
steps AS (
    SELECT *, first(pos) OVER (PARTITION BY dataset, study, chr ORDER BY mlogp DESC, pos) AS leader
    FROM hits
    UNION ALL
    SELECT dataset, study, chr, pos, mlogp,
           first(pos) OVER (PARTITION BY dataset, study, chr ORDER BY mlogp DESC, pos)
    FROM steps WHERE abs(pos - leader) > 250000
)
SELECT dataset, study, chr, leader AS pos, max(mlogp) AS mlogp, count(*) AS n_claimed,
       min(steps.pos) AS start_pos, max(steps.pos) AS end_pos
FROM steps WHERE abs(steps.pos - leader) <= 250000 GROUP BY dataset, study, chr, leader
"""


def significant_loci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the significant hits of all studies into shared loci."""
    return signals.find_shared_loci(lake_rows(spark, data_dir))


SIGNIFICANT_LOCI_SQL = f"""
WITH {SITES},
gaps AS (
    SELECT chr, pos, pos - lag(pos) OVER (PARTITION BY chr ORDER BY pos) AS gap
    FROM (SELECT DISTINCT chr, pos FROM hits)
),
loci AS (
    SELECT chr, pos, count(*) FILTER (gap > 500000) OVER (PARTITION BY chr ORDER BY pos) AS locus
    FROM gaps
)
SELECT chr, min(pos) AS start_pos, max(pos) AS end_pos, count(DISTINCT pos) AS n_positions,
       count(DISTINCT (dataset, study)) AS n_studies, count(DISTINCT dataset) AS n_datasets,
       first(pos ORDER BY mlogp DESC, pos) AS lead_pos, max(mlogp) AS lead_mlogp
FROM hits JOIN loci USING (chr, pos) GROUP BY chr, locus
"""


def phenome_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each site with a significant protein association in all trait studies."""
    return signals.rank_protein_hits_in_traits(lake_rows(spark, data_dir))


PHENOME_SCAN_SQL = f"""
WITH {SITES},
wanted AS (
    SELECT chr, pos, count(*) AS n_protein_studies
    FROM hits WHERE dataset IN ('protein', 'assay') GROUP BY ALL
)
SELECT chr, pos, study AS trait_study, n_protein_studies, mlogp AS trait_mlogp,
       (row_number() OVER (PARTITION BY chr, pos ORDER BY mlogp DESC, study))::INT AS trait_rank
FROM sites JOIN wanted USING (chr, pos) WHERE dataset = 'trait'
"""


def gene_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each study's association signal within each gene and its flanking regions."""
    return genes.summarize_gene_signal(
        lake_rows(spark, data_dir), table(spark, data_dir, "gene_regions")
    )


GENE_WINDOW_SUMMARY_SQL = f"""
WITH {SITES}
SELECT dataset, study, gene, {_SITE_SUMMARY}
FROM sites JOIN gene_regions USING (chr)
WHERE pos BETWEEN start_pos - 100000 AND end_pos + 100000 GROUP BY ALL
"""


def nearest_gene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each position in the lake with its nearest gene."""
    regions_df = table(spark, data_dir, "gene_regions")
    return genes.annotate_positions(lake_rows(spark, data_dir), regions_df)


NEAREST_GENE_SQL = """
SELECT chr, pos, gene,
       CASE WHEN gene IS NOT NULL THEN greatest(0, start_pos - pos, pos - end_pos) END AS distance
FROM (SELECT DISTINCT chr, pos FROM lake_rows WHERE chr IS NOT NULL AND pos IS NOT NULL)
LEFT JOIN gene_regions USING (chr)
QUALIFY row_number() OVER (PARTITION BY chr, pos ORDER BY distance, gene) = 1
"""


def cis_trans_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify significant protein associations as cis or trans to the protein's gene."""
    entries_df = protein_level_entries(spark, data_dir)
    regions_df = table(spark, data_dir, "gene_regions")
    return genes.classify_cis_trans(lake_rows(spark, data_dir), entries_df, regions_df)


CIS_TRANS_HITS_SQL = f"""
WITH {SITES}, {ENTRIES}
SELECT dataset, study, hits.chr, pos, mlogp, gene,
       CASE WHEN g.chr = hits.chr THEN greatest(0, start_pos - pos, pos - end_pos) END AS distance,
       CASE WHEN g.chr IS NULL THEN 'unknown' WHEN distance <= 1000000 THEN 'cis' ELSE 'trans' END
           AS locality
FROM hits LEFT JOIN studies USING (dataset, study) LEFT JOIN gene_regions g USING (gene)
WHERE dataset IN ('protein', 'assay')
"""


def manhattan_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each study into one-megabase bins for a Manhattan plot."""
    return plots.bin_signal(lake_rows(spark, data_dir))


MANHATTAN_BINS_SQL = f"""
WITH {SITES}
SELECT dataset, study, chr, floor(pos / 1000000)::BIGINT * 1000000 AS bin_start, {_SITE_SUMMARY}
FROM sites GROUP BY ALL
"""


def thin_for_plotting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each study, keeping all low p-value sites and a weighted sample of the rest."""
    return plots.thinned_sites(lake_rows(spark, data_dir))


def approx_qq_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each study's observed and expected p-value quantiles for a Q-Q plot."""
    return plots.compute_qq_quantiles(lake_rows(spark, data_dir))


def fit_signal_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each study's proportion of non-null variants and their signal strength."""
    return fit_mixtures(lake_rows(spark, data_dir))
