"""Tests for the large-group operators, with low thresholds so that small inputs exceed them."""

import itertools
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from locuslake.operators.clumping import clump
from locuslake.operators.components import connected_components
from locuslake.operators.intervals import find_nearest_genes
from locuslake.operators.median import exact_median
from locuslake.operators.pairwise import (
    pack_panels,
    compute_pairwise_sums,
    canonicalize_pairs,
)
from locuslake.operators.ranking import rank_within, running_min, running_sum
from locuslake.session import overridden
from tests.compare import assert_rows


@pytest.fixture(autouse=True)
def many_small_tasks(spark):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with overridden(spark, settings):
        yield


@pytest.fixture
def draw() -> random.Random:
    return random.Random(11)


def test_ranks_and_running_aggregates_span_slice_boundaries(spark, draw):
    rows = [
        (draw.choice("aaaabc"), n, draw.randint(-50, 50))
        for n in draw.sample(range(999), 400)
    ]
    df = spark.createDataFrame(rows, "g string, n int, x int")
    ranked_df = rank_within(df, ["g"], [F.desc("n")])
    summed_df = running_sum(ranked_df, ["g"], F.col("x"), "total", slice_rows=16)
    result = running_min(summed_df, ["g"], F.col("x"), "least", slice_rows=9)
    expected = []
    for _, group in itertools.groupby(sorted(rows, reverse=True), lambda row: row[0]):
        group_rows = list(group)
        values = [row[2] for row in group_rows]
        for rank, row in enumerate(group_rows, 1):
            expected.append(
                (*row, rank, len(group_rows), sum(values[:rank]), min(values[:rank]))
            )
    assert_rows(result, expected)


@pytest.mark.parametrize("slice_rows", [2, 16])
def test_running_aggregates_span_slices_assigned_by_ranking(spark, draw, slice_rows):
    rows = [
        (draw.choice("aaaabc"), n, draw.randint(-50, 50))
        for n in draw.sample(range(999), 400)
    ]
    df = spark.createDataFrame(rows, "g string, n int, x int")
    ranked_df = rank_within(df, ["g"], ["n"], slice_rows)
    assert (
        ranked_df.groupBy("g", "slice").count().agg(F.max("count")).first()[0]
        <= slice_rows
    )
    summed_df = running_sum(ranked_df, ["g"], F.col("x"), "total")
    result = running_min(summed_df, ["g"], F.col("x"), "least")
    expected = []
    for _, group in itertools.groupby(sorted(rows), lambda row: row[0]):
        group_rows = list(group)
        values = [row[2] for row in group_rows]
        for rank, row in enumerate(group_rows, 1):
            expected.append(
                (*row, rank, len(group_rows), sum(values[:rank]), min(values[:rank]))
            )
    assert_rows(result.drop("slice"), expected)


@pytest.mark.parametrize("max_sorted", [2, 10_000])
def test_median_is_exact_regardless_of_distribution(spark, draw, max_sorted):
    groups = {
        "single": [3.0],
        "far apart": [-1e300, 1e-300],
        "ties": [0.0] * 300 + [1.0] * 300,
        "spread": [draw.gauss(0, 5) for _ in range(501)],
        "crowded": [1.0 + draw.random() * 1e-9 for _ in range(400)] + [1.001, 0.999],
        "infinite": [1.0, math.inf, math.inf, math.inf, math.inf],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "g string, x double")
    actual = {
        tuple(row) for row in exact_median(df, ["g"], F.col("x"), max_sorted).collect()
    }
    assert actual == {
        (name, len(x), statistics.median(x)) for name, x in groups.items()
    }


@pytest.mark.parametrize("max_local_edges", [1, 1000])
def test_connected_components_handles_long_chains_and_large_stars(
    spark, draw, max_local_edges
):
    chain = [f"c{n}" for n in draw.sample(range(60), 60)]
    star = ["z", *(f"h{n}" for n in range(200))]
    edges = [
        *itertools.pairwise(chain),
        *((node, "z") for node in star),
        ("é", "e"),
        ("e", "é"),
    ]
    edges_df = spark.createDataFrame([*edges, ("alone", "alone")], "a string, b string")
    expected = [
        (node, min(nodes))
        for nodes in (chain, star, ["e", "é"])
        for node in sorted(nodes)[1:]
    ]
    assert_rows(connected_components(edges_df, max_local_edges), expected)


def test_graph_with_only_self_loops_returns_no_components(spark):
    assert connected_components(
        spark.createDataFrame([("a", "a")], "a string, b string")
    ).isEmpty()


@pytest.mark.parametrize("max_hits_per_task", [20, 1000])
def test_clumping_matches_greedy_algorithm(spark, draw, max_hits_per_task):
    hits_by_chrom = {
        1: {
            pos: float(draw.randint(8, 12))
            for pos in draw.sample(range(-100, 400), 150)
        },
        2: {pos: float(pos) for pos in range(0, 70, 2)},
        3: {0: 9.0, 10: 8.0, 20: 9.0, 21: 8.5, 31: 8.0},
    }
    expected = []
    for chrom, hits in hits_by_chrom.items():
        unassigned = set(hits)
        while unassigned:
            _, lead = min((-hits[pos], pos) for pos in unassigned)
            members = {pos for pos in unassigned if abs(pos - lead) <= 10}
            unassigned -= members
            expected.append(
                (
                    "d",
                    "s",
                    chrom,
                    lead,
                    hits[lead],
                    len(members),
                    min(members),
                    max(members),
                )
            )
    rows = [
        ("d", "s", chrom, *hit)
        for chrom, hits in hits_by_chrom.items()
        for hit in hits.items()
    ]
    schema = "dataset string, study string, chr int, pos bigint, mlogp double"
    assert_rows(
        clump(spark.createDataFrame(rows, schema), 10, max_hits_per_task), expected
    )


def test_clumping_tied_hits_takes_one_pass_per_block_not_per_lead(spark, caplog):
    hits_df = spark.range(600).selectExpr(
        "'d' dataset", "'s' study", "1 chr", "id pos", "9d mlogp"
    )
    with caplog.at_level("INFO", "locuslake"):
        leads_df = clump(hits_df, radius=9, max_hits_per_task=200)
    assert_rows(
        leads_df.select("pos", "n_claimed"), [(pos, 10) for pos in range(0, 600, 10)]
    )
    # Finalized lead variants remain in their blocks, so there are four blocks instead of three.
    assert caplog.text.count("clumping pass") == 4


def test_pack_panels_returns_one_row_per_variant_and_panel(spark):
    cells_df = spark.range(120).selectExpr(
        "id % 5 variant", "id % 2 panel", "id slot", "1d value"
    )
    assert pack_panels(cells_df, ["variant"], n_panels=2).count() == 10


def test_nearest_genes_match_brute_force_search(spark, draw):
    step = 100_000
    starts = [draw.randrange(200) * step for _ in range(60)]
    genes = [
        (
            f"g{n}",
            draw.randint(1, 2),
            start,
            start + draw.choice([-9, 0, 1, 4, 50]) * step,
        )
        for n, start in enumerate(starts)
    ]
    positions = list(
        itertools.product([1, 2, 3], range(-40 * step, 300 * step, step // 2))
    )
    expected = []
    for chrom, pos in positions:
        candidates = [
            (max(0, start - pos, pos - end), gene)
            for gene, gene_chrom, start, end in genes
            if gene_chrom == chrom
        ]
        expected.append((chrom, pos, *min(candidates, default=(None, None))[::-1]))
    result = find_nearest_genes(
        spark.createDataFrame(positions, "chr int, pos bigint"),
        spark.createDataFrame(
            genes, "gene string, chr int, start_pos bigint, end_pos bigint"
        ),
    )
    assert_rows(result, expected)


@pytest.mark.parametrize("panel_width", [2, 100])
def test_pairwise_sums_match_matrix_product(spark, panel_width):
    rng = np.random.default_rng(3)
    matrix = rng.integers(1, 9, (120, 9)) * (rng.random((120, 9)) < 0.7)
    cells_df = spark.createDataFrame(
        [("d", f"s{j}", int(i), int(matrix[i, j])) for i, j in np.argwhere(matrix)],
        "dataset string, study string, variant int, x int",
    )
    sums_df = compute_pairwise_sums(
        cells_df,
        cells_df.select("dataset", "study").distinct(),
        ["variant"],
        F.col("x"),
        lambda left, right: [np.nan_to_num(left).T @ np.nan_to_num(right)],
        ["product"],
        panel_width,
    )
    gram = (matrix.T @ matrix).astype(float).tolist()
    pairs = itertools.combinations(range(9), 2)
    expected = [("d", f"s{i}", "d", f"s{j}", gram[i][j]) for i, j in pairs]
    assert_rows(canonicalize_pairs(sums_df, "product"), expected)
    assert sums_df.count() == 9 * 10 / 2
