"""Measure study similarity by sample overlap, variant overlap and association profile."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.functions.numbers import NOMINAL_Z, z_score
from locuslake.operators.eigen import MAX_DENSE_SIZE, leading_eigenpairs
from locuslake.operators.pairwise import compute_pairwise_sums, canonicalize_pairs
from locuslake.operators.sketches import min_hash_sketch
from locuslake.operators.variants import aligned_effects, position_first
from locuslake.schema import STUDY_KEY, VARIANT_KEY
from locuslake.workspace import ScratchDirectory, freeze, _hint_broadcast_if_small

OVERLAP_BUCKETS = 1 << 13

# A variance this small relative to its sum of squares is treated as floating-point noise.
_CONSTANT_TOLERANCE = 1e-12
_MOMENTS = ("n", "a", "b", "aa", "bb", "ab")


def _distinct_studies(rows: DataFrame) -> DataFrame:
    return rows.select(*STUDY_KEY).distinct()


def _presence_mask(block: np.ndarray) -> np.ndarray:
    return (~np.isnan(block)).astype(float)


def _pairwise_moments(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    mask_a = _presence_mask(left).T
    mask_b = _presence_mask(right)
    a, b = np.nan_to_num(left).T, np.nan_to_num(right)
    return [
        mask_a @ mask_b,
        a @ mask_b,
        mask_a @ b,
        (a * a) @ mask_b,
        mask_a @ (b * b),
        a @ b,
    ]


def compute_null_correlations(rows: DataFrame, min_shared: int = 3) -> DataFrame:
    """Correlate z-scores for each study pair over variants nominally significant in neither.

    These z-scores are independent unless the two studies have overlapping samples.
    """
    null_effects_df = aligned_effects(rows).filter(F.abs(z_score("b")) < NOMINAL_Z)
    sums_df = compute_pairwise_sums(
        null_effects_df,
        _distinct_studies(rows),
        position_first(*VARIANT_KEY),
        z_score("b"),
        _pairwise_moments,
        _MOMENTS,
    )
    n, a, b, aa, bb, ab = map(F.col, _MOMENTS)
    scaled_var_a = n * aa - a * a
    scaled_var_b = n * bb - b * b
    tolerance = _CONSTANT_TOLERANCE * n
    has_variance = (scaled_var_a > tolerance * aa) & (scaled_var_b > tolerance * bb)
    correlation = F.when(
        has_variance, (n * ab - a * b) / F.sqrt(scaled_var_a * scaled_var_b)
    )
    return canonicalize_pairs(
        sums_df.filter(n >= min_shared),
        n.cast("bigint").alias("n_shared"),
        correlation.alias("correlation"),
    )


def _count_bucket_matches(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    mask_a = _presence_mask(left)
    mask_b = _presence_mask(right)
    union_counts = (
        np.add.outer(mask_a.sum(axis=0), mask_b.sum(axis=0)) - mask_a.T @ mask_b
    )
    return [
        np.array([(right == sketch[:, None]).sum(axis=0) for sketch in left.T]),
        union_counts,
    ]


def identifier_overlap(rows: DataFrame, buckets: int = OVERLAP_BUCKETS) -> DataFrame:
    """Estimate the Jaccard similarity of `snp` values for each study pair using MinHash.

    The estimate is the fraction of non-empty buckets in which both have the same minimum hash. The
    standard error is at most 0.5 / sqrt(buckets), and per-pair cost is independent of variant count.
    """
    sketches_df = freeze(
        min_hash_sketch(
            rows.filter(F.col("snp").isNotNull()), STUDY_KEY, "snp", buckets
        )
    )
    sums_df = compute_pairwise_sums(
        sketches_df,
        _distinct_studies(sketches_df),
        ["bucket"],
        F.col("least_hash"),
        _count_bucket_matches,
        ("same", "filled"),
    )
    return canonicalize_pairs(
        sums_df, (F.col("same") / F.col("filled")).alias("jaccard")
    )


def compute_truncated_svd(
    rows: DataFrame, n_components: int = 3, max_dense_size: int = MAX_DENSE_SIZE
) -> DataFrame:
    """Compute the top singular values and study loadings of the variant-by-study z-score matrix.

    The matrix is materialized once, with one row per variant and at most one entry per study, and
    then only scanned; no study pairs are generated. Each component's sign is chosen so that its
    loadings have a non-negative sum.
    """
    z_scores_df = aligned_effects(rows).withColumn("z", z_score("b"))
    # Assign a zero-based matrix column index to each study with at least one entry.
    studies_df = freeze(
        _distinct_studies(z_scores_df)
        .repartition(1)
        .sortWithinPartitions(*STUDY_KEY)
        .withColumn("i", F.monotonically_increasing_id())
    )
    with ScratchDirectory(rows.sparkSession) as scratch:
        matrix_df = scratch.table(
            z_scores_df.join(_hint_broadcast_if_small(studies_df), list(STUDY_KEY))
            .groupBy(*position_first(*VARIANT_KEY))
            .agg(F.collect_list(F.struct("i", "z")).alias("cells"))
            .select(F.col("cells.i").alias("columns"), F.col("cells.z").alias("values"))
        )
        eigenvalues, eigenvectors = leading_eigenpairs(
            matrix_df, studies_df.count(), n_components, max_dense_size
        )
    study_idx, component_idx = np.indices(eigenvectors.shape).reshape(2, -1)
    loadings = pa.table(
        {
            "i": study_idx,
            "component": pa.array(component_idx + 1, pa.int32()),
            "singular_value": np.sqrt(eigenvalues.clip(0))[component_idx],
            "loading": (
                eigenvectors * np.where(eigenvectors.sum(axis=0) < 0, -1, 1)
            ).ravel(),
        }
    )
    return studies_df.join(rows.sparkSession.createDataFrame(loadings), "i").drop("i")
