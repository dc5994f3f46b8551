"""Parse variant identifiers: a single rsID or a comma-separated list of rsIDs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def starts_with_rs(snp: Column) -> Column:
    """Return the publishers' `rs` prefix filter: case-sensitive, untrimmed and excluding nulls."""
    return snp.startswith("rs")


def rs_identifiers(snp: Column) -> Column:
    """Extract rsIDs (`rs` plus digits) from a comma-separated list, ignoring surrounding spaces."""
    return F.regexp_extract_all(snp, F.lit(r"(?:\A|,) *(rs[0-9]+) *(?=,|\z)"), 1)
