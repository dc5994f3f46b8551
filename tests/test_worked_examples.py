"""Test analyses on small inputs against hand-calculated results."""

import math

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.analysis import catalog, cross_study, deliveries, quality, signals
from locuslake.operators import variants
from locuslake.operators.harmonize import Lookups
from locuslake.plans.release import diff_release
from locuslake.schema import to_ddl
from locuslake.sources.lake import FLAT_TYPES
from tests.compare import assert_rows

DATASETS = {"t": "trait", "p": "protein", "a": "assay"}
ROW_DEFAULTS = dict(snp="rs1", chr=1, eaf=0.25, beta=1.0, se=1.0, pval=0.5, mlogp=1.0)


def row(study: str, pos: int, alleles: str = "GA", **overrides) -> dict:
    """Build a lake row, deriving the dataset from study[0] and effect allele from alleles[0]."""
    keys = dict(dataset=DATASETS[study[0]], study=study, pos=pos)
    return (
        ROW_DEFAULTS
        | keys
        | dict(zip(("effect_allele", "other_allele"), alleles))
        | overrides
    )


def lake(spark, *rows: dict) -> DataFrame:
    return spark.createDataFrame(rows, to_ddl(FLAT_TYPES))


def entries(spark, **genes: str) -> DataFrame:
    rows = [
        (DATASETS[name[0]], name, name, name, gene, True)
        for name, gene in genes.items()
    ]
    return spark.createDataFrame(
        rows, "dataset study src file_name gene is_first".split()
    )


@pytest.mark.parametrize("crowded", ["false", "true", "pos = 1"])
def test_catalog_counts_each_study_once_despite_duplicates_and_nulls(
    spark, monkeypatch, crowded
):
    monkeypatch.setattr(catalog, "_is_crowded", lambda _: F.expr(crowded))
    df = lake(
        spark,
        *[row("t", 1, snp="rs1", mlogp=8.0)] * 3,
        row("t", 1, "AG", snp="rs2", mlogp=9.0),
        row("t", 1, snp="rs2"),
        row("t", 1, snp="rs2", mlogp=math.inf) | {"dataset": "assay"},
        *(row(study, 1, snp=None) for study in ("t", "t2", "t3")),
        row("t", 2, snp="rs9", mlogp=7.3),
        row("p", 2, snp=""),
        row("t", 3, snp=None, mlogp=math.nan),
        # A study with a null name is counted, but is ignored when choosing the consensus SNP ID.
        row("t", 4, snp="rs1") | {"study": None},
        row("t", 4, snp="rs1", mlogp=8.0) | {"dataset": None, "study": None},
        row("t", 4, snp="rs2"),
        row("t", 5, mlogp=None) | {"dataset": None},
        row("t", None),
        row("t", 6, effect_allele=None),
    )
    expected = [
        (1, 1, "A", "G", "rs2", 4, 2, 1, 9.0),
        (1, 2, "A", "G", "", 2, 2, 1, 7.3),
        (1, 3, "A", "G", None, 1, 1, 0, None),
        (1, 4, "A", "G", "rs2", 3, 1, 1, 8.0),
        (1, 5, "A", "G", "rs1", 1, 0, 0, None),
    ]
    assert_rows(catalog.catalog_variants(df), expected)
    assert catalog.catalog_variants(lake(spark)).isEmpty()


def test_q_values_handle_ties_duplicates_and_invalid_rows(spark):
    df = lake(
        spark,
        *[row("t", 1, pval=0.01)] * 2,
        row("t", 1, pval=0.9),
        row("t", 1, "AG", pval=0.25),
        row("t", 2, pval=0.4),
        row("t", 3, pval=0.4),
        row("t", 4, pval=1.0),
        *(row("t", 5, pval=pval) for pval in (None, math.nan, -0.1, 1.1)),
        row("t", None),
        row("t", 6, chr=None),
        row("t", 6, other_allele=None),
        row("t", 6) | {"study": None},
        row("p", 1, pval=0.0),
    )
    # For the m = 5 hypothesis tests, p * m / rank is 0.05, 0.625, 0.5, 0.5 and 1.
    expected = [
        ("t", 1, 0.05),
        ("t", 1, 0.5),
        ("t", 2, 0.5),
        ("t", 3, 0.5),
        ("t", 4, 1.0),
    ]
    q_values_df = signals.compute_q_values(df)
    assert_rows(
        q_values_df.select("study", "pos", "q_value"), [*expected, ("p", 1, 0.0)]
    )


def test_q_values_are_empty_without_p_values(spark):
    assert signals.compute_q_values(lake(spark)).isEmpty()
    assert signals.compute_q_values(lake(spark, row("t", 1, pval=None))).isEmpty()


def test_mendelian_randomization(spark):
    df = lake(
        spark,
        row("p", 1, beta=1.0, se=0.1),
        row("p", 2, beta=0.6, se=0.1),
        row("p", 1, chr=2, beta=2.0, se=0.1),
        row("p", 1, chr=3, beta=0.5, se=0.1),
        row("t", 1, beta=1.0, se=0.5),
        row("t", 2, beta=9.0),
        row("t", 1, "AG", chr=2, beta=-4.0),
        row("t", 1, chr=3, beta=9.0),
    )
    # Instruments (x, y, w) of (1, 1, 4) and (2, 4, 1) give slope 12 / 8 and residuals -0.5 and 1.
    expected = ("protein", "p", "t", 2, 1.5, 8**-0.5, 2.0)
    assert_rows(cross_study.estimate_causal_effects(df), [expected])


def test_meta_analysis(spark):
    df = lake(
        spark,
        row("p", 1),
        row("a", 1, "AG", beta=-6.0, se=0.5),
        row("p", 2),
        row("p2", 1),
    )
    # Effects 1 and 6 with weights 1 and 4 give a pooled effect of 5, with residuals -4 and 1.
    pooled_df = cross_study.meta_analyze_by_gene(
        df, entries(spark, p="g", a="g", p2="h")
    )
    assert_rows(pooled_df, [("g", 1, 1, "A", "G", 2, 5.0, 5**-0.5, 20.0)])


def test_cross_platform_replication(spark):
    beta_pairs = [(6.0, 2.0), (-6.0, -1.0), (6.0, -3.0), (6.0, 0.0), (5.0, 9.0)]
    rows = [
        row(s, pos, beta=b)
        for pos, pair in enumerate(beta_pairs)
        for s, b in zip("pa", pair)
    ]
    rows = lake(spark, *rows, row("p", 99, beta=9.0))
    actual_df = cross_study.compute_platform_replication(
        rows, entries(spark, p="g", a="g")
    )
    assert_rows(actual_df, [("p", "a", "g", 5, 4, 2, 1)])


def test_significant_loci(spark):
    hits = [("t", 0, 7.3), ("t2", 0, 9.0), ("p", 500_000, 9.0), ("p", 750_000, 7.2)]
    rows = [
        row(study, pos, mlogp=mlogp)
        for study, pos, mlogp in [*hits, ("t", 1_000_001, 8.0)]
    ]
    assert_rows(
        signals.find_shared_loci(lake(spark, *rows)),
        [
            (1, 0, 500_000, 2, 3, 2, 0, 9.0),
            (1, 1_000_001, 1_000_001, 1, 1, 1, 1_000_001, 8.0),
        ],
    )


def test_top_hits(spark):
    df = lake(
        spark,
        row("t", 5, chr=2, mlogp=3.0),
        row("t", 9, snp="rs9", mlogp=3.0),
        row("t", 9, snp="rs10", mlogp=3.0),
        row("t", 9, snp="rs0", mlogp=2.0),
        row("t", 1, mlogp=math.inf),
        row("t", 2, mlogp=1.0),
    )
    expected = [
        ("trait", "t", 1, 1, 9, "rs10", 3.0),
        ("trait", "t", 2, 2, 5, "rs1", 3.0),
    ]
    assert_rows(signals.get_top_sites(df, count=2), expected)


def test_deduplication(spark):
    dupes = [
        row("t", 1, mlogp=m, se=se)
        for m, se in [(math.nan, 0.1), (2.0, 0.3), (2.0, 0.2)]
    ]
    tied = [row("t", 2, mlogp=mlogp) for mlogp in (None, math.nan, math.inf)]
    deduplicated_df = variants.deduplicate(
        lake(spark, *dupes, *tied, row("t", 1, "AG"))
    )
    assert_rows(
        deduplicated_df.select("pos", "effect_allele", "se", "mlogp", "n_copies"),
        [(1, "G", 0.2, 2.0, 3), (2, "G", 1.0, math.inf, 3), (1, "A", 1.0, 1.0, 1)],
    )


def test_allele_alignment(spark):
    rows = [
        row("t", 1, "AG", se=0.5),
        row("t", 1),
        row("t", 2, eaf=-1.0),
        row("t", 3, "AA"),
    ]
    assert_rows(
        variants.aligned_associations(lake(spark, *rows)).drop(
            "dataset", "study", "chr"
        ),
        [(1, "A", "G", -1.0, 0.5, 0.75), (2, "A", "G", 1.0, 1.0, None)],
    )


def test_release_changes(spark):
    same = row("t", 1, beta=math.nan)
    new_df = lake(
        spark, same, same, row("t", 2), row("t", 2, se=2.0), row("t", 3), row("t", 4)
    )
    old_df = lake(spark, same, row("t", 2), row("t", 3, "AG"))
    assert_rows(diff_release(new_df, old_df), [("t", 1, 2, 1, 1, 1)])


def test_attrition(spark):
    def create_df(columns: str, *rows: tuple) -> DataFrame:
        return spark.createDataFrame(rows, columns.split()).selectExpr(
            "'f' src", "0d beta", "*"
        )

    traits_df = create_df("rsids chrom", ("rs1", 1), ("rs2", None), ("RS3", 1))
    proteins_df = create_df(
        "rsids chrom variant_name", ("rs1", "chrX", "v"), ("rs2", "chrY", "w")
    )
    assays_df = create_df(
        "variant_id chrom", ("v", None), ("v", 1), ("w", 1), (None, 1)
    )
    lookups = Lookups(
        create_df(
            "variant_name effect_allele_freq", ("v", 0.1), ("v", None), ("v", 0.2)
        ),
        create_df(
            "variant_id rsid", ("v", "rs1"), ("v", "rs2"), ("w", None), (None, "rs3")
        ),
    )
    assert_rows(
        deliveries.summarize_attrition(traits_df, proteins_df, assays_df, lookups).drop(
            "src"
        ),
        [
            ("trait", 3, 1, 0, 1, 1, False),
            ("protein", 2, 0, 2, 1, 3, True),
            ("assay", 4, 2, 2, 2, 2, False),
        ],
    )


def test_effective_sample_size(spark):
    # At eaf = 0.5 the sample size is 2 / se^2: 200, 800 and 20,000. The rare variant is excluded.
    common_rows = [
        row("t", pos, eaf=0.5, se=se) for pos, se in enumerate((0.1, 0.05, 0.01))
    ]
    sizes_df = quality.estimate_sample_sizes(
        lake(spark, *common_rows, row("t", 9, eaf=0.01))
    )
    assert_rows(sizes_df, [("trait", "t", 3, 800.0)])


def test_strand_ambiguity(spark):
    rows = [
        row("t", 1),
        row("p", 1, "AG"),
        row("a", 1, "CT"),
        row("a", 2, "AT"),
        row("a", 3, "A*"),
    ]
    assert_rows(
        quality.profile_strand_ambiguity(lake(spark, *rows)).drop("dataset"),
        [("t", 1, 0, 0), ("p", 1, 0, 0), ("a", 2, 1, 1)],
    )
