import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from locuslake.functions import chromosomes, identifiers, naming, numbers
from locuslake.functions.normal import two_sided_mlogp


@pytest.fixture
def check(spark):
    def check_cases(column_fn, cases: dict, sql_type: str = "string") -> None:
        df = spark.createDataFrame([(value,) for value in cases], f"x {sql_type}")
        actual = [row[0] for row in df.select(column_fn(F.col("x"))).collect()]
        assert dict(zip(cases, actual)) == cases

    return check_cases


def test_chromosome_numbers(check):
    cases = {
        "chr1": 1,
        "chrX": 23,
        "chr23": 23,
        "b2_chr07": 7,
        "chr999999999": 999_999_999,
    }
    null_cases = dict.fromkeys(["7", None, "chrY", "chr1234567890"])
    check(chromosomes.chromosome_number, cases | null_cases)


def test_is_bad_chromosome_flags_only_unparseable_chr_labels(check):
    invalid_labels = [
        "chrY",
        "chrM",
        "chrx",
        "chr",
        "chr 1",
        "chr1\n",
        "chr-1",
        "chr١",
        "chrchr1",
    ]
    cases = dict.fromkeys(invalid_labels, True) | dict.fromkeys(
        ["chr1", "chrX", "7", "CHRY", None], False
    )
    check(chromosomes.is_bad_chromosome, cases)


def test_identifier_lists_are_split_and_stripped_of_spaces_only(check):
    cases = {
        "rs1": ["rs1"],
        " rs1 , rs2,,rs1": ["rs1", "rs2", "rs1"],
        "RS1,rsX,rs,rs1 2,xrs3,\trs4,rs5\n": [],
        None: None,
    }
    check(identifiers.rs_identifiers, cases)


def test_trait_study_names(check):
    invalid_urls = [
        "h://x/.gz",
        "h://x/a.gz?v=1",
        "h://x/a.gz.tbi",
        "h://x/a.gz ",
        "h://x/A.GZ",
        None,
    ]
    cases = {"h://x/A.gz": "A", "a.gz": "a", "h://x.gz/a.gz.2.gz": "a.parquet.2"}
    check(naming.trait_study, cases | dict.fromkeys(invalid_urls))


def test_assay_study_names(check):
    cases = {
        "A_1.tar": "a_1",
        "A.tar.tar": "a.parquet",
        "ÄB.tar": "äb",
        "A.TAR": None,
        None: None,
    }
    check(naming.assay_study, cases)


def test_key_parsing_requires_full_match(check):
    suffixes = ["", "chr01/s.parquet", "s.parquet.tmp", "x/chr1/s.parquet"]
    unmatched_keys = [f"lake/t/{suffix}" for suffix in suffixes]
    cases = {
        "lake/t/s_chr7.parquet": ("flat", "t", "s_chr7", None),
        "lake/t/chr7/s.parquet.parquet": ("split", "t", "s.parquet", 7),
        "lake/chr7/s.parquet": ("flat", "chr7", "s", None),
    } | dict.fromkeys(
        [*unmatched_keys, "lakes/t/s.parquet"], ("other", None, None, None)
    )
    check(lambda key: F.struct(*naming.key_parts("lake", key).values()), cases)


def test_keys_are_built_without_padding_or_escaping(check):
    cases = {7: "lake/t/chr7/a 5%.parquet", None: "lake/t/a 5%.parquet"}
    check(
        lambda chrom: naming.object_key("lake", F.lit("t"), F.lit("a 5%"), chrom),
        cases,
        "int",
    )


def test_finite_values(check):
    cases = {1e308: 1e308, -1.0: -1.0} | dict.fromkeys(
        [math.nan, math.inf, -math.inf, None]
    )
    check(lambda _: numbers.finite("x"), cases, "double")


def test_floor_to_rounds_negative_numbers_down(check):
    check(
        lambda x: numbers.floor_to(x, 10),
        {0: 0, 9: 0, 10: 10, -1: -10, -10: -10},
        "bigint",
    )


def test_normal_tail_matches_erfc(check):
    cases = {
        z: pytest.approx(-math.log10(math.erfc(abs(z) / math.sqrt(2))), abs=1e-11)
        for z in np.linspace(-37, 37, 1001).tolist()
    }
    check(two_sided_mlogp, cases, "double")


def test_normal_tail_is_accurate_when_probability_underflows(check):
    def compute_mlogp_by_continued_fraction(z: float) -> float:
        denominator = z
        for depth in range(40, 0, -1):
            denominator = z + depth / denominator
        return (z * z / 2 + math.log(denominator * math.sqrt(math.pi / 2))) / math.log(
            10
        )

    cases = {
        z: pytest.approx(compute_mlogp_by_continued_fraction(z), rel=1e-13)
        for z in (39.0, 64.0, 1e3, 1e9)
    }
    check(two_sided_mlogp, cases, "double")
