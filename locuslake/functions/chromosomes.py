"""Parse and validate chromosome labels such as `chr7` and `chrX`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from locuslake.schema import X_CHROMOSOME

_PREFIX = "chr"


def chromosome_label(text: Column) -> Column:
    """Extract the text after the first `chr`, or null if `chr` is absent."""
    return F.when(
        text.contains(_PREFIX), F.substr(text, F.instr(text, _PREFIX) + len(_PREFIX))
    )


def chromosome_number(text: Column) -> Column:
    """Parse a label as an integer, mapping X to 23 and any other non-numeric label to null."""
    label = chromosome_label(text)
    return F.when(label == "X", X_CHROMOSOME).when(
        label.rlike(r"\A[0-9]{1,9}\z"), label.cast("int")
    )


def is_bad_chromosome(text: Column) -> Column:
    """Flag labels with no numeric mapping, such as `chrY`. Missing labels are not flagged."""
    return text.isNotNull() & text.contains(_PREFIX) & chromosome_number(text).isNull()
