"""Common table expressions shared by the SQL specifications."""

ENTRIES = r"""
listed AS (
    SELECT 'trait' AS dataset, line_no::VARCHAR AS entry, line_no, path_https AS src,
           replace(nullif(regexp_extract(path_https, '([^/]+)\.gz$', 1), ''), '.gz', '.parquet')
               AS study,
           study AS file_name, NULL::VARCHAR AS gene
    FROM trait_manifest
    UNION ALL
    SELECT 'protein', line_no::VARCHAR, line_no, urls, m.filename, m.filename, gene
    FROM protein_manifest m
    UNION ALL
    SELECT 'assay', entry_id, 0, entry_id,
           CASE WHEN entry_name LIKE '%.tar'
                THEN lower(replace(left(entry_name, -4), '.tar', '.parquet')) END,
           CASE WHEN entry_name LIKE '%.tar' THEN entry_name END, gene
    FROM assay_catalog WHERE parent_id = 'folder_a'
),
entries AS (
    SELECT *, study IS NOT NULL
              AND row_number() OVER (PARTITION BY dataset, study ORDER BY line_no, entry) = 1
              AS is_first
    FROM listed
),
studies AS (SELECT dataset, study, src, file_name, gene FROM entries WHERE is_first)
"""

OBJECTS = r"""
matched AS (
    SELECT *, regexp_extract(object_key,
                             '^lake/([^/]+)/(?:chr([1-9][0-9]{0,8})/)?([^/]+)\.parquet$',
                             ['dataset', 'n', 'study']) AS part
    FROM lake_objects
),
objects AS (
    SELECT object_key, size_bytes, modified_at,
           nullif(part.dataset, '') AS dataset, nullif(part.study, '') AS study,
           nullif(part.n, '')::INT AS chr,
           CASE WHEN part.n <> '' THEN 'split' WHEN part.study <> '' THEN 'flat' ELSE 'other' END
               AS layout
    FROM matched
)
"""

PARSED_PROTEINS = r"""
labelled_proteins AS (
    SELECT *, CASE WHEN contains(chrom, 'chr') THEN substr(chrom, instr(chrom, 'chr') + 3) END
                  AS label
    FROM protein_rows
),
parsed_proteins AS (
    SELECT *, CASE WHEN label = 'X' THEN 23
                   WHEN regexp_full_match(label, '[0-9]{1,9}') THEN label::INT END AS chr,
           label IS NOT NULL AND chr IS NULL AS is_bad
    FROM labelled_proteins
)
"""

HARMONIZED = f"""
{PARSED_PROTEINS},
harmonized AS (
    SELECT 'trait' AS dataset, src, rsids AS snp, chrom AS chr, pos,
           alt_allele AS effect_allele, ref_allele AS other_allele, af_alt AS eaf, beta,
           sebeta AS se, pval, mlogp
    FROM trait_rows WHERE rsids LIKE 'rs%'
    UNION ALL
    SELECT 'protein', src, rsids, chr, pos, effect_allele, other_allele, effect_allele_freq,
           beta, se, pval, minus_log10_pval
    FROM parsed_proteins LEFT JOIN allele_annotation USING (variant_name)
    WHERE rsids LIKE 'rs%' AND src NOT IN (SELECT src FROM parsed_proteins WHERE is_bad)
    UNION ALL
    SELECT 'assay', src, rsid, chrom, pos38, allele1, allele0, a1freq, beta, se,
           pow(10, -log10p), log10p
    FROM assay_rows JOIN build_mapping USING (variant_id) WHERE rsid IS NOT NULL
)
"""

SITES = """
sites AS (
    SELECT dataset, study, chr, pos, max(mlogp) AS mlogp
    FROM lake_rows WHERE chr IS NOT NULL AND pos IS NOT NULL AND isfinite(mlogp)
    GROUP BY ALL
),
hits AS (SELECT * FROM sites WHERE mlogp >= 7.3)
"""

ORIENTED = """
oriented AS (
    SELECT dataset, study, chr, pos, beta, se,
           least(effect_allele, other_allele) AS low_allele,
           greatest(effect_allele, other_allele) AS high_allele,
           CASE WHEN effect_allele < other_allele THEN -beta ELSE beta END AS b,
           CASE WHEN NOT (isfinite(eaf) AND eaf BETWEEN 0 AND 1) THEN NULL
                WHEN effect_allele < other_allele THEN 1 - eaf ELSE eaf END AS frequency
    FROM lake_rows
    WHERE chr IS NOT NULL AND pos IS NOT NULL AND effect_allele <> other_allele
)
"""

ALIGNED = f"""
{ORIENTED},
aligned AS (
    SELECT dataset, study, chr, pos, low_allele, high_allele, b, se, frequency
    FROM oriented WHERE isfinite(beta) AND isfinite(se) AND se > 0
    QUALIFY row_number() OVER (PARTITION BY dataset, study, chr, pos, low_allele, high_allele
                               ORDER BY se, b, frequency NULLS LAST) = 1
)
"""
