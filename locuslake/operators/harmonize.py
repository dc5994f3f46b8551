"""Map each publisher's rows to the standard ten-column schema.

Harmonization only maps and filters. Alleles keep their orientation and case, and duplicates, nulls
and invalid values are left for the data quality checks. The columns listed in `keep` come first in
the output. A missing input column raises an error.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locuslake.functions.chromosomes import chromosome_number, is_bad_chromosome
from locuslake.functions.identifiers import starts_with_rs
from locuslake.operators.lookup import join_lookup
from locuslake.schema import ASSAY, PROTEIN, STANDARD_TYPES, TRAIT
from locuslake.workspace import broadcast_if_small


@dataclass(frozen=True)
class Lookups:
    """Protein rows need the allele annotation and assay rows the build mapping."""

    allele_annotation: DataFrame | None = None
    build_mapping: DataFrame | None = None


def _select_standard_columns(
    df: DataFrame, keep: Sequence[str], **sources: Column | str
) -> DataFrame:
    """Select and cast the standard columns; those not mapped in `sources` are selected by name."""
    columns = []
    for name, sql_type in STANDARD_TYPES.items():
        source = sources.get(name, name)
        column = F.col(source) if isinstance(source, str) else source
        columns.append(column.cast(sql_type).alias(name))
    return df.select(*keep, *columns)


def harmonize_trait_rows(df: DataFrame, keep: Sequence[str] = ("src",)) -> DataFrame:
    """Harmonize trait rows that have an rsID, using the alternate allele as the effect allele."""
    return _select_standard_columns(
        df.filter(starts_with_rs(F.col("rsids"))),
        keep,
        snp="rsids",
        chr="chrom",
        effect_allele="alt_allele",
        other_allele="ref_allele",
        eaf="af_alt",
        se="sebeta",
    )


def harmonize_protein_rows(
    df: DataFrame, allele_annotation: DataFrame, keep: Sequence[str] = ("src",)
) -> DataFrame:
    """Harmonize protein rows that have an rsID, adding the annotated allele frequency if any."""
    frequencies = allele_annotation.select("variant_name", "effect_allele_freq")
    with_rsid = df.filter(starts_with_rs(F.col("rsids")))
    return _select_standard_columns(
        join_lookup(with_rsid, frequencies, "variant_name", "left"),
        keep,
        snp="rsids",
        chr=chromosome_number(F.col("chrom")),
        eaf="effect_allele_freq",
        mlogp="minus_log10_pval",
    )


def harmonize_assay_rows(
    df: DataFrame, build_mapping: DataFrame, keep: Sequence[str] = ("src",)
) -> DataFrame:
    """Harmonize assay rows that have a mapped identifier (rsID or not), using the mapped position.

    The p-value is derived from `log10p` and underflows to 0 below about 1e-324.
    """
    mapped = build_mapping.select("variant_id", "rsid", "pos38").filter(
        F.col("rsid").isNotNull()
    )
    return _select_standard_columns(
        join_lookup(df, mapped, "variant_id", "inner"),
        keep,
        snp="rsid",
        chr="chrom",
        pos="pos38",
        effect_allele="allele1",
        other_allele="allele0",
        eaf="a1freq",
        pval=F.pow(10.0, -F.col("log10p")),
        mlogp="log10p",
    )


def harmonize(
    dataset: str, df: DataFrame, lookups: Lookups, keep: Sequence[str]
) -> DataFrame:
    """Apply the publisher-specific mapping for `dataset`."""
    if dataset == TRAIT:
        return harmonize_trait_rows(df, keep)
    if dataset == PROTEIN and lookups.allele_annotation is not None:
        return harmonize_protein_rows(df, lookups.allele_annotation, keep)
    if dataset == ASSAY and lookups.build_mapping is not None:
        return harmonize_assay_rows(df, lookups.build_mapping, keep)
    raise ValueError(
        f"can't harmonize {dataset!r}: unknown dataset, or its lookup is missing"
    )


def drop_bad_chromosome_files(
    protein_df: DataFrame, file_key: str = "src"
) -> DataFrame:
    """Drop every file in which any row has a chromosome label that isn't a number or X."""
    bad_files = (
        protein_df.filter(is_bad_chromosome(F.col("chrom"))).select(file_key).distinct()
    )
    return protein_df.join(broadcast_if_small(bad_files), file_key, "anti")
