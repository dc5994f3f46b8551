"""The standard schema that all publishers' associations are harmonized to, and its keys."""

from collections.abc import Mapping

TRAIT = "trait"
PROTEIN = "protein"
ASSAY = "assay"
DATASETS = (TRAIT, PROTEIN, ASSAY)
# Both of these publishers measure protein levels, each on its own platform.
PROTEIN_LEVEL_DATASETS = (PROTEIN, ASSAY)

# A study is stored unpartitioned (flat) or partitioned by chromosome (split).
FLAT, SPLIT = "flat", "split"

STANDARD_TYPES = {
    "snp": "string",
    "chr": "int",
    "pos": "bigint",
    "effect_allele": "string",
    "other_allele": "string",
    "eaf": "double",
    "beta": "double",
    "se": "double",
    "pval": "double",
    "mlogp": "double",
}
STANDARD_COLUMNS = tuple(STANDARD_TYPES)

STUDY_KEY = ("dataset", "study")
PARTITION_KEY = (*STUDY_KEY, "chr")
POSITION_KEY = ("chr", "pos")
# Variant keys: with alleles as reported, and with alleles sorted to match across studies.
REPORTED_VARIANT_KEY = (*POSITION_KEY, "effect_allele", "other_allele")
VARIANT_KEY = (*POSITION_KEY, "low_allele", "high_allele")

X_CHROMOSOME = 23
CHROMOSOMES = tuple(range(1, X_CHROMOSOME + 1))


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format a mapping of column names to SQL types as a DDL schema string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())
