"""Parse blocks of delimited text into typed rows and validate each file.

Columns are resolved by header name once per block, so files may differ in column order. Multiple
formats are parsed in one pass: a format's n-th field of a given type maps to the shared column
(slot) `{type}_{n}`, and `typed_rows` restores the field names.
"""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locuslake.sources.formats import Field, FileFormat
from locuslake.sources.unpack import HTTP_ERROR, NO_MEMBER, UNREADABLE
from locuslake.workspace import rebalance

OK = "ok"
BAD_HEADER = "bad_header"
LONG_LINE = "long_line"
BAD_NUMBER = "bad_number"
BAD_CHROMOSOME = "bad_chromosome"
# In priority order: a file with multiple errors is rejected for the first one listed here.
PROBLEMS = [
    HTTP_ERROR,
    UNREADABLE,
    NO_MEMBER,
    BAD_HEADER,
    LONG_LINE,
    BAD_NUMBER,
    BAD_CHROMOSOME,
]

MISSING_NUMBER = "NA"
# Spark's casts also accept padding, hexadecimals and type suffixes; these patterns reject
# those forms before the cast.
_DECIMAL = r"\A[-+.0-9eE]+\z"
_DECIMAL_OR_NON_FINITE = r"\A(?:[-+.0-9eE]+|(?i:nan|[-+]?inf(?:inity)?))\z"


def _slots(file_format: FileFormat) -> dict[str, Field]:
    slots: dict[str, Field] = {}
    for field in file_format.fields:
        type_index = sum(other.type == field.type for other in slots.values())
        slots[f"{field.type}_{type_index}"] = field
    return slots


def format_property(
    formats: Sequence[FileFormat], getter: Callable[[FileFormat], Any]
) -> Column:
    """Look up a property of the format matching each row's `file_kind`."""
    kind = F.col("file_kind")
    return F.coalesce(
        *(F.when(kind == fmt.kind, F.lit(getter(fmt))) for fmt in formats)
    )


def header_names(formats: Sequence[FileFormat]) -> Column:
    return F.split("header", format_property(formats, lambda fmt: fmt.separator))


def repartition_blocks(blocks_df: DataFrame) -> DataFrame:
    """Repartition blocks to parallelize parsing, which costs far more than decompression.

    Gzip is not splittable, so a single task decompresses each file. Sorting by `file_kind` lets
    downstream readers of one kind skip the stored lines of the others.
    """
    rebalanced_df = rebalance(blocks_df, "file_id", "member_name", "lines_before")
    return rebalanced_df.sortWithinPartitions("file_kind")


def _resolve_headers(
    blocks_df: DataFrame, formats: Sequence[FileFormat], slots: list[str]
) -> DataFrame:
    """Add each block's field indexes and maximum field count, and flag incomplete headers."""
    names = F.col("names")
    missing_headers = F.array_except(
        format_property(formats, lambda fmt: fmt.headers), names
    )
    is_bad_header = (
        F.col("header").isNotNull()
        & F.col("text").isNull()
        & (F.size(missing_headers) > 0)
    )

    def get_field_index(slot: str) -> Column:
        slot_formats = [fmt for fmt in formats if slot in _slots(fmt)]
        header = format_property(slot_formats, lambda fmt: _slots(fmt)[slot].header)
        return (F.array_position(names, header) - 1).cast("int")

    resolved_df = blocks_df.withColumn("names", header_names(formats)).withColumns(
        {
            "separator": format_property(formats, lambda fmt: fmt.separator),
            "max_fields": F.when(
                ~format_property(formats, lambda fmt: fmt.ragged), F.size(names)
            ),
            **{f"{slot}_place": get_field_index(slot) for slot in slots},
        }
    )
    detail = F.concat(F.lit("the header lacks "), F.array_join(missing_headers, ", "))
    return flag_lines(resolved_df, is_bad_header, BAD_HEADER, detail)


def flag_lines(
    lines_df: DataFrame, condition: Column, error_code: str, detail: Column
) -> DataFrame:
    """Record an error on rows matching `condition`, preserving any existing error."""
    return lines_df.withColumns(
        {
            "problem": F.coalesce("problem", F.when(condition, error_code)),
            "detail": F.coalesce("detail", F.when(condition, detail)),
        }
    )


def parse_lines(
    blocks_df: DataFrame,
    formats: Sequence[FileFormat],
    allow_non_finite: bool = False,
    is_spread: bool = False,
) -> DataFrame:
    """Parse blocks into one row per data line, plus header and trailer rows with null `line_no`.

    Empty fields, missing trailing fields and `NA` in numeric columns become null.
    `allow_non_finite` also accepts NaN and infinities as numbers. Blocks first go through
    `repartition_blocks`, unless `is_spread` indicates that the caller already repartitioned them.
    """
    slot_types = {
        slot: field.type for fmt in formats for slot, field in _slots(fmt).items()
    }
    numeric_slots = [slot for slot in slot_types if slot_types[slot] != "string"]
    pattern = _DECIMAL_OR_NON_FINITE if allow_non_finite else _DECIMAL
    raw_cols = {slot: F.col(f"{slot}_text") for slot in slot_types}

    def cast_slot(slot: str) -> Column:
        if slot not in numeric_slots:
            return raw_cols[slot]
        return F.when(
            raw_cols[slot].rlike(pattern), raw_cols[slot].try_cast(slot_types[slot])
        )

    def is_malformed(slot: str) -> Column:
        return F.col(slot).isNull() & (raw_cols[slot] != MISSING_NUMBER)

    lines_df = (
        _resolve_headers(
            blocks_df if is_spread else repartition_blocks(blocks_df),
            formats,
            list(slot_types),
        )
        .select("*", F.posexplode_outer(F.split("text", "\n")).alias("offset", "line"))
        .withColumn("fields", F.split("line", F.col("separator")))
        .withColumns(
            {
                f"{slot}_text": F.nullif(
                    F.get("fields", F.col(f"{slot}_place")), F.lit("")
                )
                for slot in slot_types
            }
        )
        .withColumns({slot: cast_slot(slot) for slot in slot_types})
        .withColumn(
            "misread_place",
            F.coalesce(
                *(
                    F.when(is_malformed(slot), F.col(f"{slot}_place"))
                    for slot in numeric_slots
                )
            ),
        )
    )
    has_extra_fields = F.size("fields") > F.col("max_fields")
    lines_df = flag_lines(
        lines_df, has_extra_fields, LONG_LINE, F.lit("more fields than the header")
    )
    bad_number_detail = F.concat(
        F.lit("no number in column "), F.get("names", F.col("misread_place"))
    )
    lines_df = flag_lines(
        lines_df, F.col("misread_place").isNotNull(), BAD_NUMBER, bad_number_detail
    )
    return lines_df.select(
        "file_id",
        "file_kind",
        "member_name",
        (F.col("lines_before") + F.col("offset") + 1).alias("line_no"),
        *slot_types,
        F.when(F.col("line").isNull(), F.col("header")).alias("header"),
        "line_total",
        "stripes",
        "problem",
        "detail",
    )


def field_column(file_format: FileFormat, field_name: str) -> Column:
    """Return the slot column that holds the given field in the parsed lines."""
    slot_by_name = {field.name: slot for slot, field in _slots(file_format).items()}
    return F.col(slot_by_name[field_name])


def typed_rows(lines_df: DataFrame, file_format: FileFormat) -> DataFrame:
    """Select the data rows of one file format, aliasing slot columns to their field names."""
    return lines_df.filter(
        (F.col("file_kind") == file_format.kind) & F.col("line_no").isNotNull()
    ).select(
        "file_id",
        "member_name",
        "line_no",
        *(F.col(slot).alias(field.name) for slot, field in _slots(file_format).items()),
    )


def _problem_when(
    condition: Column, error_code: Column | str, detail: Column | str
) -> Column:
    rank = F.array_position(F.lit(PROBLEMS), F.lit(error_code))
    fields = (
        rank.alias("rank"),
        F.lit(error_code).alias("problem"),
        F.lit(detail).alias("detail"),
    )
    return F.when(condition, F.struct(*fields))


def validate_files(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its `verdict`, plus `n_rows` if valid or a `reason` if not.

    Row counts must match the totals in the trailer rows. This detects a source that returned
    different content when a lost task was retried.
    """
    file_key = ("file_id", "file_kind")
    counts_df = lines_df.groupBy(
        *file_key, "problem", "detail", "header", "stripes"
    ).agg(
        F.count("line_no").alias("n_rows"),
        F.min("line_no").alias("line_no"),
        F.sum("line_total").alias("line_total"),
        F.count("line_total").alias("n_closed"),
    )
    detail = F.concat_ws(" on data line ", "detail", F.col("line_no").cast("string"))
    n_rows = F.sum("n_rows")
    n_trailers = F.sum("n_closed")
    has_all_trailers = n_trailers.eqNullSafe(F.min("stripes")) & n_trailers.eqNullSafe(
        F.max("stripes")
    )
    is_complete = has_all_trailers & (n_rows == F.sum("line_total"))
    files_df = counts_df.groupBy(*file_key).agg(
        n_rows.alias("n_rows"),
        F.coalesce(
            F.least(
                F.min(
                    _problem_when(
                        F.col("problem").isNotNull(), F.col("problem"), detail
                    )
                ),
                _problem_when(
                    F.min("header") != F.max("header"), BAD_HEADER, "the headers differ"
                ),
            ),
            _problem_when(~is_complete, UNREADABLE, "lines went missing"),
        ).alias("finding"),
    )
    return files_df.select(
        *file_key,
        F.coalesce("finding.problem", F.lit(OK)).alias("verdict"),
        F.col("finding.detail").alias("reason"),
        F.when(F.col("finding").isNull(), F.col("n_rows")).alias("n_rows"),
    )
