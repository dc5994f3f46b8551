"""Test approximate statistics and fitted models against exact reference computations."""

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from locuslake.analysis import catalog, fine_mapping, plots, similarity
from locuslake.analysis.frequency_model import impute_frequencies
from locuslake.analysis.mixture import fit_mixtures
from locuslake.operators.eigen import MAX_DENSE_SIZE
from locuslake.queries import comparisons, quality, signals, variants
from locuslake.queries.shared_sql import ALIGNED, SITES
from locuslake.queries.tables import lake_rows
from locuslake.sources.manifests import protein_entries
from tests.brute_force import read_table_rows
from tests.compare import assert_rows, to_tuples, run_sql

SAME_ALLELES = ("1 chr", "'C' effect_allele", "'A' other_allele", "0d eaf")


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def z_of(row: dict) -> float | None:
    is_valid = is_finite(row["beta"]) and is_finite(row["se"]) and row["se"] > 0
    return row["beta"] / row["se"] if is_valid else None


def group_rows_by_study(data_dir: str) -> dict[tuple[str, str], list[dict]]:
    studies = defaultdict(list)
    for row in read_table_rows(data_dir, "lake_rows"):
        studies[row["dataset"], row["study"]].append(row)
    return studies


def distinct_snp_ids(rows: list[dict]) -> set[str]:
    return {row["snp"] for row in rows} - {None}


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for (dataset, study), rows in group_rows_by_study(data_dir).items():
        for key in [
            ("study", dataset, study),
            ("dataset", dataset, "*"),
            ("lake", "*", "*"),
        ]:
            groups[key] += rows
    actual = to_tuples(variants.approx_distinct_variants(spark, data_dir))
    assert {row[:3]: row[3] for row in actual} == {
        key: len(rows) for key, rows in groups.items()
    }
    for row in actual:
        assert row[4] == pytest.approx(
            len(distinct_snp_ids(groups[row[:3]])), rel=0.05, abs=2
        )


def test_sketches_are_accurate_at_high_cardinality(spark):
    ranges = {"a": (0, 400_000), "b": (200_000, 600_000), "c": (0, 4000)}
    a, b, c = (
        spark.range(*bounds).selectExpr(
            "'d' dataset", f"'{name}' study", "concat('rs', id) snp"
        )
        for name, bounds in ranges.items()
    )
    df = a.union(b).union(c)
    counts = dict(to_tuples(catalog.distinct_identifiers(df).select("study", "n_snps")))
    assert counts == pytest.approx(
        {"a": 400_000, "b": 400_000, "c": 4000, "*": 600_000}, rel=0.03
    )
    overlaps = {
        row[1] + row[3]: row[4] for row in to_tuples(similarity.identifier_overlap(df))
    }
    assert overlaps == pytest.approx({"ab": 1 / 3, "ac": 0.01, "bc": 0}, abs=0.02)


def test_study_overlap_approximates_exact_jaccard_similarity(spark, data_dir):
    studies = group_rows_by_study(data_dir)
    snps = {
        study: ids for study, rows in studies.items() if (ids := distinct_snp_ids(rows))
    }
    expected = {
        (*a, *b): len(snps[a] & snps[b]) / len(snps[a] | snps[b])
        for a, b in itertools.combinations(sorted(snps), 2)
    }
    actual = {
        row[:4]: row[4]
        for row in to_tuples(comparisons.approx_study_overlap(spark, data_dir))
    }
    assert actual == pytest.approx(expected, abs=0.05)


@pytest.mark.parametrize(
    "analysis",
    [catalog.distinct_identifiers, similarity.identifier_overlap, plots.thinned_sites],
)
def test_estimates_are_invariant_to_duplicates_and_row_order(
    spark, sample_dir, analysis
):
    df = lake_rows(spark, sample_dir)
    shuffled_df = (
        df.union(df.where("chr < 9")).repartition(5, "beta").sortWithinPartitions("se")
    )
    assert_rows(
        analysis(shuffled_df).drop("n_rows"), to_tuples(analysis(df).drop("n_rows"))
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    values_by_study = {
        study: values
        for study, rows in group_rows_by_study(data_dir).items()
        if (values := sorted(row["mlogp"] for row in rows if is_finite(row["mlogp"])))
    }
    points = to_tuples(signals.approx_qq_quantiles(spark, data_dir))
    assert sorted(point[:3] for point in points) == [
        (*study, permille)
        for study in sorted(values_by_study)
        for permille in plots.QQ_PERMILLES
    ]
    for dataset, study, permille, n_values, expected, observed in points:
        sorted_values, quantile = values_by_study[dataset, study], permille / 1000
        ranks = [
            rank for rank, value in enumerate(sorted_values, 1) if value == observed
        ]
        assert n_values == len(sorted_values)
        assert expected == pytest.approx(-math.log10(1 - quantile))
        assert (
            min(abs(rank - quantile * n_values) for rank in ranks)
            <= 0.0005 * n_values + 1
        )


def test_thinning_keeps_low_p_value_sites_and_samples_the_rest_uniformly(
    spark, data_dir
):
    sites = set(to_tuples(run_sql(f"WITH {SITES} FROM sites", data_dir)))
    weak_sites = {site for site in sites if site[4] < 2}
    actual = to_tuples(signals.thin_for_plotting(spark, data_dir))
    sampled_sites = {row[:5] for row in actual if row[5] == 20}
    assert {row[:5] for row in actual if row[5] == 1} == sites - weak_sites
    assert sampled_sites <= weak_sites
    assert len(actual) == len(sampled_sites) + len(sites - weak_sites)
    for key_slice in (slice(0, 2), slice(2, 3), slice(0, 0)):
        counts = Counter(site[key_slice] for site in sampled_sites)
        for key, n in Counter(site[key_slice] for site in weak_sites).items():
            assert abs(counts[key] - 0.05 * n) <= 5 * math.sqrt(0.0475 * n) + 2


def test_p_value_checks_match_brute_force(spark, data_dir):
    def z_to_mlogp(z: float) -> float:
        if z < 37:
            return -math.log10(math.erfc(z / math.sqrt(2)))
        return (z * z / 2 + math.log((z + 1 / z) * math.sqrt(math.pi / 2))) / math.log(
            10
        )

    expected = []
    for study, rows in group_rows_by_study(data_dir).items():
        reported = [
            (r["mlogp"], r["pval"] or 0, z_of(r)) for r in rows if is_finite(r["mlogp"])
        ]
        p_mismatch = [
            abs(mlogp + math.log10(p)) > 0.01 for mlogp, p, _ in reported if 0 < p <= 1
        ]
        pairs = [
            (mlogp, z_to_mlogp(abs(z))) for mlogp, _, z in reported if z is not None
        ]
        z_mismatch = [
            abs(mlogp - implied) > 0.05 + 0.01 * implied for mlogp, implied in pairs
        ]
        expected.append(
            (*study, len(p_mismatch), sum(p_mismatch), len(z_mismatch), sum(z_mismatch))
        )
    assert_rows(quality.pvalue_consistency(spark, data_dir), expected)


def log_likelihood(z: np.ndarray, weight: np.ndarray | float, sd: float) -> np.ndarray:
    log_null = np.log1p(-weight) - z * z / 2
    log_signal = np.log(weight / sd) - z * z / (2 * sd * sd)
    return np.logaddexp(log_null, log_signal).mean(axis=-1) - math.log(2 * math.pi) / 2


def test_mixture_fit_is_at_least_as_good_as_grid_search(spark, data_dir):
    z_scores = {
        study: np.array(values)
        for study, rows in group_rows_by_study(data_dir).items()
        if (values := [z for z in map(z_of, rows) if z is not None])
    }
    fits = to_tuples(signals.fit_signal_mixture(spark, data_dir))
    assert {fit[:2]: fit[2] for fit in fits} == {
        study: len(z) for study, z in z_scores.items()
    }
    weights = 1 / (1 + np.exp(np.linspace(-14, 14, 141)[:, None]))
    for dataset, study, _, weight, sd, fitted_ll in fits:
        z = z_scores[dataset, study]
        grid_ll = max(
            log_likelihood(z, weights, sigma).max()
            for sigma in np.geomspace(2, 100, 60)
        )
        assert 0 <= weight <= 1 and sd >= 2
        assert fitted_ll == pytest.approx(log_likelihood(z, weight, sd), abs=1e-9)
        assert fitted_ll >= grid_ll - 1e-4


def test_mixture_fit_recovers_known_parameters(spark):
    rng = np.random.default_rng(5)
    z = rng.normal(size=40_000) * np.where(rng.random(40_000) < 0.1, 6, 1)
    df = spark.createDataFrame(z[:, None], ["beta"]).selectExpr(
        "'d' dataset", "'s' study", "beta", "1d se"
    )
    fit = fit_mixtures(df).first()
    assert (fit.signal_share, fit.signal_sd) == pytest.approx((0.1, 6), rel=0.05)


@pytest.mark.parametrize("max_dense", [similarity.MAX_DENSE_SIZE, 1])
def test_truncated_svd_matches_full_svd(spark, data_dir, max_dense):
    z_scores = run_sql(
        f"WITH {ALIGNED} SELECT *, b / se AS z FROM aligned", data_dir
    ).to_pandas()
    variant_key = ["chr", "pos", "low_allele", "high_allele"]
    study_key = ["dataset", "study"]
    matrix = z_scores.pivot(index=variant_key, columns=study_key, values="z").fillna(0)
    svd = similarity.compute_truncated_svd(
        lake_rows(spark, data_dir), 3, max_dense
    ).toPandas()
    loadings = svd.pivot(index=study_key, columns="component", values="loading")
    expected = np.linalg.svd(matrix, compute_uv=False)[:3]
    np.testing.assert_allclose(
        svd.groupby("component").singular_value.max(), expected, rtol=1e-6
    )
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(3), atol=1e-6)
    np.testing.assert_allclose(
        np.linalg.norm(matrix @ loadings, axis=0), expected, rtol=1e-6
    )


def make_dominant_study_matrix() -> np.ndarray:
    matrix = np.random.default_rng(1).normal(size=(12, 5))
    matrix[3, 2] = 1e6
    return matrix


@pytest.mark.parametrize(
    ("matrix", "max_dense"),
    [
        (make_dominant_study_matrix(), 1),
        (make_dominant_study_matrix()[:, [0, 0, 1]], 1),
        (np.random.default_rng(2).normal(size=(200, 150)), 2000),
        (np.random.default_rng(3).normal(size=(30, 600)), MAX_DENSE_SIZE),
    ],
    ids=[
        "a dominant study",
        "twin studies",
        "more studies than a block",
        "several scans",
    ],
)
def test_truncated_svd_returns_three_components_in_edge_cases(spark, matrix, max_dense):
    entries = [(f"{j:03}", i, float(z)) for (i, j), z in np.ndenumerate(matrix)]
    df = spark.createDataFrame(entries, "study string, pos bigint, beta double")
    df = df.selectExpr("*", "'d' dataset", "1d se", *SAME_ALLELES)
    svd = similarity.compute_truncated_svd(df, 3, max_dense).toPandas()
    loadings = svd.pivot(
        index="study", columns="component", values="loading"
    ).to_numpy()
    expected = pytest.approx(
        np.linalg.svd(matrix, compute_uv=False)[:3], rel=1e-6, abs=1e-6
    )
    assert svd.groupby("component").singular_value.max().to_numpy() == expected
    assert np.linalg.norm(matrix @ loadings, axis=0) == expected
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(3), atol=1e-9)


def test_mixture_likelihood_does_not_clip_extreme_z_scores(spark):
    df = spark.sql(
        "SELECT 'd' dataset, 's' study, explode(array(0d, 1e200)) beta, 1d se"
    )
    fit = fit_mixtures(df).first()
    expected = math.log(0.5) - math.log(2 * math.pi) / 2 - (math.log(1e200) + 0.5) / 2
    assert fit[3:] == pytest.approx((0.5, 1e200, expected), rel=1e-6)


def test_truncated_svd_returns_two_components_for_two_studies(spark, odd_dir):
    df = lake_rows(spark, odd_dir).where("study = '0042'")
    assert_rows(
        similarity.compute_truncated_svd(df).select("component"),
        [(1,), (1,), (2,), (2,)],
    )


def test_truncated_svd_is_empty_for_empty_input(spark, odd_dir):
    assert similarity.compute_truncated_svd(
        lake_rows(spark, odd_dir).limit(0)
    ).isEmpty()


def test_correlation_is_null_for_zero_variance_study(spark):
    betas = {
        "level": [0.3, 0.3, 0.3],
        "rising": [0.1, 0.2, 0.4],
        "twice": [0.2, 0.4, 0.8],
    }
    df = spark.createDataFrame(
        [
            (study, pos, beta)
            for study, values in betas.items()
            for pos, beta in enumerate(values)
        ],
        "study string, pos bigint, beta double",
    ).selectExpr("*", "'d' dataset", "0.7d se", *SAME_ALLELES)
    assert_rows(
        similarity.compute_null_correlations(df).select(
            "study_a", "study_b", "correlation"
        ),
        [("level", "rising", None), ("level", "twice", None), ("rising", "twice", 1.0)],
    )


def test_fine_mapping_handles_weights_that_overflow_double(spark):
    peaks = {("protein", "p"): 1, ("trait", "same"): 1, ("trait", "other"): 2}
    df = spark.createDataFrame(
        [
            (*study, pos, 90.0 * (pos == peak))
            for study, peak in peaks.items()
            for pos in (1, 2)
        ],
        "dataset string, study string, pos bigint, beta double",
    ).selectExpr("*", "0.01d se", *SAME_ALLELES)
    manifest_df = protein_entries(
        spark.sql("SELECT 1 line_no, 'u' urls, 'p' filename, 'g' gene")
    )
    genes_df = spark.sql("SELECT 'g' gene, 1 chr, 1L start_pos, 2L end_pos")
    credible_sets_df = fine_mapping.find_credible_sets(df, manifest_df, genes_df)
    assert_rows(credible_sets_df.select("pos", "probability"), [(1, 1.0)])
    coloc_df = fine_mapping.compute_colocalization(df, manifest_df, genes_df)
    assert_rows(
        coloc_df.select("trait_study", "shared_probability"),
        [("same", 1.0), ("other", 0.0)],
    )


@pytest.mark.parametrize("se", [1e-7, 1e-9, 1e-200])
def test_tied_variants_have_equal_probability_at_extreme_weights(spark, se):
    betas = {("protein", "p"): (0.9, 1, 1), ("trait", "t"): (0, 1, 0)}
    df = spark.createDataFrame(
        [
            (*study, pos, float(b), se)
            for study, vals in betas.items()
            for pos, b in enumerate(vals)
        ],
        "dataset string, study string, pos bigint, beta double, se double",
    ).selectExpr("*", *SAME_ALLELES)
    manifest_df = protein_entries(
        spark.sql("SELECT 1 line_no, 'u' urls, 'p' filename, 'g' gene")
    )
    genes_df = spark.sql("SELECT 'g' gene, 1 chr, 1L start_pos, 2L end_pos")
    credible_sets_df = fine_mapping.find_credible_sets(df, manifest_df, genes_df)
    assert_rows(credible_sets_df.select("pos", "probability"), [(1, 0.5), (2, 0.5)])
    # Half of the causal pairs share a variant, with a prior of 1e-5 (1e-8 for distinct variants).
    coloc_df = fine_mapping.compute_colocalization(df, manifest_df, genes_df)
    assert_rows(coloc_df.select("shared_probability"), [(1000 / 1001,)])


_USABLE_ROWS_SQL = """
SELECT dataset, study, chr, pos, se, if(eaf IS NULL, NULL, least(eaf, 1 - eaf)) AS maf
FROM lake_rows
WHERE pos IS NOT NULL AND isfinite(se) AND se > 0
  AND (eaf IS NULL OR (isfinite(eaf) AND eaf BETWEEN 0 AND 1))
"""


def test_held_out_and_missing_frequencies_are_all_predicted(spark, data_dir):
    actual = quality.predict_missing_frequency(spark, data_dir).toArrow()
    expected = run_sql(
        f"FROM ({_USABLE_ROWS_SQL}) WHERE maf IS NULL OR pos % 7 = 0", data_dir
    )
    assert_rows(actual.drop_columns("predicted_maf"), to_tuples(expected))
    assert all(0 <= value <= 0.5 for value in actual["predicted_maf"].to_pylist())


def test_frequency_predictions_halve_mean_baseline_error(spark, sample_dir):
    [(mean,)] = to_tuples(
        run_sql(
            f"SELECT avg(maf) FROM ({_USABLE_ROWS_SQL}) WHERE pos % 7 <> 0", sample_dir
        )
    )
    held_out = (
        quality.predict_missing_frequency(spark, sample_dir)
        .where("maf >= 0")
        .toPandas()
    )
    mae = (held_out.predicted_maf - held_out.maf).abs().mean()
    assert mae <= (mean - held_out.maf).abs().mean() / 2


def test_held_out_frequencies_do_not_influence_predictions(spark, sample_dir):
    df = lake_rows(spark, sample_dir)
    is_held_out = (F.col("pos") % 7 == 0) & F.col("eaf").between(0, 1)
    modified_df = df.withColumn("eaf", F.when(is_held_out, 0.5).otherwise(F.col("eaf")))
    expected = to_tuples(impute_frequencies(df).drop("maf"))
    assert_rows(impute_frequencies(modified_df).drop("maf"), expected)


@pytest.mark.parametrize("untrained", ["study = 't1'", "dataset = 'trait'", "true"])
def test_studies_without_training_rows_get_predictions(spark, odd_dir, untrained):
    df = lake_rows(spark, odd_dir).withColumn(
        "eaf", F.expr(f"if({untrained}, NULL, eaf)")
    )
    predictions = to_tuples(
        impute_frequencies(df).where(untrained).select("predicted_maf")
    )
    assert predictions
    assert all(0 <= value <= 0.5 for (value,) in predictions)
