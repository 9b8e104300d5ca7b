"""Column expressions shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark does not parse it as a nested field path."""
    return "`" + name.replace("`", "``") + "`"


def nest_original_row(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``row`` struct that preserves the original columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any with the same name."""
    temp_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_col, struct)
    names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: F.col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), body)[0]


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval ``[start, end)``."""
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps ``spans`` leave in ``[0, length)``. Starts and ends must both be sorted."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], length)
    return F.filter(
        F.zip_with(starts, ends, span), lambda gap: gap["end"] > gap["start"]
    )


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of an array of spans."""
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, x: acc + x["end"] - x["start"]
    )


def remove_byte_spans(text: Column, spans: Column, separator: str = "") -> Column:
    """Remove the given byte spans from ``text``, in time linear in its length."""

    def join_remaining(data: Column) -> Column:
        def extract_segment(gap: Column) -> Column:
            return data.substr(gap["start"] + 1, gap["end"] - gap["start"]).cast(
                "string"
            )

        return F.array_join(
            F.transform(complement_spans(spans, F.length(data)), extract_segment),
            separator,
        )

    return F.when(F.size(spans) == 0, text).otherwise(
        let(text.cast("binary"), join_remaining)
    )
