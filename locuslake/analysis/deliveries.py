"""Reports on harmonization attrition and lookup coverage for each delivered file.

Lookup tables are first aggregated to one row per join key, so none of these joins fans out.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locuslake.functions.chromosomes import chromosome_number, is_bad_chromosome
from locuslake.functions.identifiers import starts_with_rs
from locuslake.operators.harmonize import Lookups
from locuslake.operators.lookup import join_lookup
from locuslake.schema import ASSAY, PROTEIN, TRAIT


def _with_match_counts(
    df: DataFrame, lookup: DataFrame, join_key: str, value_column: str
) -> DataFrame:
    """Add counts of matching lookup rows: all (`n_matches`) and with a non-null value (`n_valued`)."""
    match_counts = lookup.groupBy(join_key).agg(
        F.count("*").alias("n_matches"), F.count(value_column).alias("n_valued")
    )
    return join_lookup(df, match_counts, join_key, "left").fillna(
        0, ["n_matches", "n_valued"]
    )


def _with_protein_match_counts(protein_rows: DataFrame, lookups: Lookups) -> DataFrame:
    annotation = lookups.allele_annotation
    return _with_match_counts(
        protein_rows, annotation, "variant_name", "effect_allele_freq"
    )


def _with_assay_match_counts(assay_rows: DataFrame, lookups: Lookups) -> DataFrame:
    return _with_match_counts(assay_rows, lookups.build_mapping, "variant_id", "rsid")


def _aggregate_attrition(dataset: str, df: DataFrame, fan_out: Column) -> DataFrame:
    """Aggregate attrition per file. `fan_out` is the number of harmonized rows per input row."""
    chrom = F.col("chrom")
    is_missing_chr = (
        chromosome_number(chrom) if dataset == PROTEIN else chrom
    ).isNull()
    is_invalid_chr = is_bad_chromosome(chrom) if dataset == PROTEIN else F.lit(False)
    multiplier, n_rows = F.col("k"), F.col("count")
    return (
        df.groupBy("src", "chrom", fan_out.cast("bigint").alias("k"))
        .count()
        .groupBy(F.lit(dataset).alias("dataset"), "src")
        .agg(
            F.sum(n_rows).alias("rows_in"),
            F.sum(F.when(multiplier == 0, n_rows).otherwise(0)).alias("rows_no_id"),
            F.sum(F.when(multiplier > 0, n_rows * (multiplier - 1)).otherwise(0)).alias(
                "rows_added"
            ),
            F.sum(F.when(is_missing_chr, n_rows * multiplier).otherwise(0)).alias(
                "rows_no_chr"
            ),
            F.sum(F.when(is_missing_chr, 0).otherwise(n_rows * multiplier)).alias(
                "rows_out"
            ),
            F.bool_or(is_invalid_chr).alias("has_bad_chr"),
        )
    )


def summarize_attrition(
    trait_rows: DataFrame,
    protein_rows: DataFrame,
    assay_rows: DataFrame,
    lookups: Lookups,
) -> DataFrame:
    """Count the rows per file that lack an identifier or chromosome, or come from join fan-out."""
    has_id = starts_with_rs(F.col("rsids"))
    protein_fan_out = F.when(has_id, F.greatest("n_matches", F.lit(1))).otherwise(0)
    summaries = [
        _aggregate_attrition(TRAIT, trait_rows, F.when(has_id, 1).otherwise(0)),
        _aggregate_attrition(
            PROTEIN, _with_protein_match_counts(protein_rows, lookups), protein_fan_out
        ),
        _aggregate_attrition(
            ASSAY, _with_assay_match_counts(assay_rows, lookups), F.col("n_valued")
        ),
    ]
    return reduce(DataFrame.unionByName, summaries)


def _aggregate_lookup_coverage(dataset: str, df: DataFrame, join_key: str) -> DataFrame:
    n_matches = F.col("n_matches")
    return df.groupBy(F.lit(dataset).alias("dataset"), "src").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col(join_key).isNull()).alias("n_null_key"),
        F.count_if(F.col(join_key).isNotNull() & (n_matches == 0)).alias("n_unmatched"),
        F.count_if(n_matches == 1).alias("n_single"),
        F.count_if(n_matches > 1).alias("n_multiple"),
        F.count_if((n_matches > 0) & (F.col("n_valued") == 0)).alias("n_no_value"),
        (F.count_if(n_matches > 0) / F.count("*")).alias("match_rate"),
    )


def summarize_lookup_coverage(
    protein_rows: DataFrame, assay_rows: DataFrame, lookups: Lookups
) -> DataFrame:
    """Count the rows in each delivered file that match zero, one or multiple lookup rows."""
    protein_coverage = _aggregate_lookup_coverage(
        PROTEIN, _with_protein_match_counts(protein_rows, lookups), "variant_name"
    )
    assay_coverage = _aggregate_lookup_coverage(
        ASSAY, _with_assay_match_counts(assay_rows, lookups), "variant_id"
    )
    return protein_coverage.unionByName(assay_coverage)


def _find_duplicate_keys(
    lookup_name: str,
    lookup: DataFrame,
    df: DataFrame,
    join_key: str,
    *value_columns: str
) -> DataFrame:
    duplicate_keys = (
        lookup.filter(F.col(join_key).isNotNull())
        .groupBy(join_key)
        .agg(
            F.count("*").alias("n_entries"),
            F.count_distinct(F.struct(*value_columns)).alias("n_values"),
        )
        .filter(F.col("n_entries") > 1)
    )
    return duplicate_keys.join(df.groupBy(join_key).count(), join_key, "left").select(
        F.lit(lookup_name).alias("lookup_name"),
        F.col(join_key).alias("lookup_key"),
        "n_entries",
        "n_values",
        F.coalesce("count", F.lit(0)).alias("rows_affected"),
    )


def find_key_conflicts(
    protein_rows: DataFrame, assay_rows: DataFrame, lookups: Lookups
) -> DataFrame:
    """Find duplicate lookup keys, with counts of their distinct values and affected input rows."""
    annotation = lookups.allele_annotation
    mapping = lookups.build_mapping
    return _find_duplicate_keys(
        "allele_annotation",
        annotation,
        protein_rows,
        "variant_name",
        "effect_allele_freq",
    ).unionByName(
        _find_duplicate_keys(
            "build_mapping", mapping, assay_rows, "variant_id", "rsid", "pos38"
        )
    )
