"""Parse lines of landing files into typed columns, with a reject reason for each invalid line.

Spark's CSV reader does not fit these files: it supports only one null token, treats the per-lane
fields as malformed, accepts exponents and cannot report which field failed. Lines are instead split
and cast with built-in expressions. A single regex detects already normalized lines, the common
case, which only need splitting. Other lines are first unquoted and normalized field by field.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopmart.sources.fields import Field, is_full_match
from loopmart.sources.layouts import FileLayout

NULL_TOKENS = ("", "NULL", "null")

_QUOTED_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"'


def parse_lines(lines_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Add the layout's typed columns to a DataFrame with ``file_name`` and ``line_text``.

    An invalid line gets the position of its first invalid field in ``field_no`` and a ``reason``:
    MISSING, BAD_TIME, BAD_NUMBER, OVERFLOW or TOO_LONG. Both are null for a valid line. If a file
    name lacks a required date, its lines fail with NO_EDITION_DATE at position 0. A leading
    byte-order mark and a trailing carriage return are ignored, but preserved in ``line_text``.
    """
    fields = layout.fields
    text_cols = {
        _text_column_name(field): _field_at(index) for index, field in enumerate(fields)
    }
    typed_cols = {
        field.name: field.value(F.col(_text_column_name(field))) for field in fields
    }
    first_failure = F.coalesce(
        *[F.when(_is_invalid_field(field), i) for i, field in enumerate(fields, 1)]
    )
    field_no = F.col("field_no")
    bad_text = F.col("_bad_text")
    error_code = F.element_at(
        F.array(*[field.fault(bad_text) for field in fields]), field_no
    )
    reason = F.when(bad_text.isNotNull(), error_code).when(
        field_no.isNotNull(), "MISSING"
    )
    parsed_df = (
        lines_df.withColumn("_line", clean_line_text())
        .withColumn("_cells", _normalize_fields(F.col("_line"), layout))
        .withColumns(text_cols)
        .withColumns(typed_cols)
        # explode blocks predicate pushdown, which would duplicate the parsing in downstream filters.
        .withColumn("field_no", F.explode(F.array(first_failure)))
        .withColumn("_bad_text", _field_at(field_no - 1))
        .withColumn("reason", reason)
        .drop("_line", "_cells", "_bad_text", *text_cols)
    )
    return _with_effective_date(parsed_df) if layout.dated_by_name else parsed_df


def clean_line_text() -> Column:
    """Strip leading byte-order marks and trailing carriage returns from ``line_text``."""
    line = F.col("line_text")
    needs_trim = line.startswith("\ufeff") | line.endswith("\r")
    return F.when(
        needs_trim, F.rtrim(F.ltrim(line, F.lit("\ufeff")), F.lit("\r"))
    ).otherwise(line)


def extract_effective_date(file_name_col: str) -> Column:
    """Parse the first yyyy_MM_dd in a file name, returning null if it is missing or invalid."""
    date_text = F.regexp_substr(file_name_col, F.lit(r"\d{4}_\d\d_\d\d"))
    return F.when(
        ~date_text.startswith("0000"), F.translate(date_text, "_", "-").try_cast("date")
    )


def is_data_line(layout: FileLayout) -> Column:
    """Return whether ``line_no`` is past the header."""
    return F.col("line_no") > layout.header_lines


def split_rejects(
    parsed_df: DataFrame, layout: FileLayout
) -> tuple[DataFrame, DataFrame]:
    """Split lines into accepted and rejected DataFrames. Each non-header line is in exactly one."""
    data_df = parsed_df.filter(is_data_line(layout))
    return data_df.filter("field_no IS NULL"), data_df.filter("field_no IS NOT NULL")


def split_fields(line: Column, delimiter: str, max_fields: int | None = None) -> Column:
    """Split a line into unquoted fields, up to ``max_fields``. Malformed quoting is left as is."""

    def unquote(cell: Column) -> Column:
        content = F.substring(cell, 2, F.length(cell) - 2)
        return F.when(
            is_full_match(cell, _QUOTED_FIELD_PATTERN),
            F.regexp_replace(content, '""', '"'),
        ).otherwise(cell)

    cell_pattern = F.lit(f"({_QUOTED_FIELD_PATTERN}|[^{delimiter}]*+){delimiter}")
    cells = F.regexp_extract_all(F.concat(line, F.lit(delimiter)), cell_pattern)
    return F.transform(
        cells if max_fields is None else F.slice(cells, 1, max_fields), unquote
    )


def _normalize_fields(line: Column, layout: FileLayout) -> Column:
    """Return the line's fields as normalized strings, with '' for null."""
    delimiter = layout.delimiter
    fields = layout.fields

    def normalize_cell(cell: Column, index: Column) -> Column:
        text = F.when(cell.isin(*NULL_TOKENS), "")
        for position, field in enumerate(fields):
            text = text.when(index == position, field.tidied(cell))
        return text

    normalized_pattern = delimiter.join(
        field.tidy_pattern(delimiter) for field in fields
    )
    is_normalized = line.rlike(rf"\A{normalized_pattern}(?:{delimiter}|\z)")
    return F.when(is_normalized, F.split(line, delimiter, len(fields) + 1)).otherwise(
        F.transform(split_fields(line, delimiter, len(fields)), normalize_cell)
    )


def _field_at(index: Column | int) -> Column:
    return F.nullif(F.get("_cells", index), F.lit(""))


def _text_column_name(field: Field) -> str:
    return f"_{field.name}_text"


def _is_invalid_field(field: Field) -> Column:
    is_null = F.isnull(field.name)
    return (
        is_null if field.required else is_null & F.isnotnull(_text_column_name(field))
    )


def _with_effective_date(parsed_df: DataFrame) -> DataFrame:
    is_undated = F.isnull("meta_effective_date")
    return parsed_df.withColumn(
        "meta_effective_date", extract_effective_date("file_name")
    ).withColumns(
        {
            "field_no": F.when(is_undated, 0).otherwise(F.col("field_no")),
            "reason": F.when(is_undated, "NO_EDITION_DATE").otherwise(F.col("reason")),
        }
    )
