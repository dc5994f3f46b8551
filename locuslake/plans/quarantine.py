"""Validate association rows and quarantine those with invalid values."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locuslake.functions.numbers import has_standard_error, is_finite, is_proportion
from locuslake.schema import X_CHROMOSOME
from locuslake.sources.lake import LAKE_COLUMNS
from locuslake.workspace import save_table


class ValidationResult(NamedTuple):
    """The clean and quarantine tables, read back after writing."""

    clean: DataFrame
    quarantined: DataFrame


def _is_valid_allele(allele: Column) -> Column:
    # Fast path: nearly all alleles are a single base and can skip the regex.
    return allele.isin(*"ACGT") | allele.rlike(r"\A[ACGT]+\z")


def _validation_rules() -> dict[str, Column]:
    effect = F.col("effect_allele")
    other = F.col("other_allele")
    return {
        "chr": F.col("chr").between(1, X_CHROMOSOME),
        "pos": F.col("pos") >= 1,
        "allele": _is_valid_allele(effect)
        & _is_valid_allele(other)
        & (effect != other),
        "eaf": F.col("eaf").isNull() | is_proportion("eaf"),
        "beta": is_finite("beta"),
        "se": has_standard_error(),
        "pval": is_proportion("pval"),
        "mlogp": is_finite("mlogp") & (F.col("mlogp") >= 0.0),
    }


def failed_rules() -> Column:
    """Return the comma-separated names of the rules a row fails. A null result is a failure."""
    failures = (
        F.when(condition, None).otherwise(name)
        for name, condition in _validation_rules().items()
    )
    return F.concat_ws(",", *failures)


def validate_and_quarantine(rows: DataFrame, output: str) -> ValidationResult:
    """Write valid rows to `{output}/clean` and invalid rows, with `reasons`, to `{output}/quarantine`.

    Neither write triggers a shuffle.
    """
    checked_rows = rows.select(*LAKE_COLUMNS, failed_rules().alias("reasons"))
    is_valid = F.col("reasons") == ""
    return ValidationResult(
        save_table(checked_rows.filter(is_valid).drop("reasons"), f"{output}/clean"),
        save_table(checked_rows.filter(~is_valid), f"{output}/quarantine"),
    )
