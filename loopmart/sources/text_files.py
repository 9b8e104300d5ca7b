"""Read plain or gzipped landing files, tagging each line with its file name and line number."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loopmart.operators.materialize import broadcast_if_small, checkpoint
from loopmart.sources.file_names import (
    landing_relative_path,
    extract_file_name,
    extract_first_line_number,
    percent_decode,
)
from loopmart.sources.folders import escape_glob
from loopmart.sources.layouts import FileLayout
from loopmart.sources.lines import parse_lines

_BLOCK_KEY = ["_url", "_block_start"]


def scan_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read the lines at the given paths as input for ``parse_files``."""
    escaped_paths = [escape_glob(path) for path in paths]
    return _with_file_metadata(
        spark.read.text(escaped_paths, lineSep="\n", recursiveFileLookup=True)
    )


def scan_file_stream(
    spark: SparkSession, landing_dir: str, layout: FileLayout
) -> DataFrame:
    """Stream the lines of the layout's files, with the same schema as ``scan_files``."""
    source_dir = escape_glob(f"{landing_dir}/{layout.kind}")
    return _with_file_metadata(
        spark.readStream.text(source_dir, lineSep="\n", recursiveFileLookup=True)
    )


def parse_files(
    scanned_df: DataFrame, landing_dir: str, layout: FileLayout, spread: bool = False
) -> DataFrame:
    """Parse and eagerly checkpoint scanned lines, then add ``file_name`` and ``line_no``.

    Only rejected lines keep their text. Gzip files are not splittable, so one task decompresses
    each. Set ``spread`` to distribute the much more expensive parsing across the cluster.
    """
    path = landing_relative_path(
        scanned_df.sparkSession, landing_dir, percent_decode(F.col("_url"))
    )
    lines_df = scanned_df.withColumn("_scan_id", F.monotonically_increasing_id())
    if spread:
        lines_df = lines_df.hint("rebalance", "_scan_id")
    parsed_df = checkpoint(
        parse_lines(lines_df.withColumn("file_name", extract_file_name(path)), layout)
        .withColumn("line_text", F.when(F.isnotnull("field_no"), F.col("line_text")))
        .drop("file_name")
    )
    return (
        parsed_df.join(
            broadcast_if_small(_compute_block_offsets(parsed_df, path)), _BLOCK_KEY
        )
        .withColumn("line_no", F.col("_scan_id") + F.col("_offset"))
        .drop(*_BLOCK_KEY, "_scan_id", "_offset")
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS _url",
        "_metadata.file_block_start AS _block_start",
        "value AS line_text",
    )


def _compute_block_offsets(lines_df: DataFrame, path: Column) -> DataFrame:
    """Return each block's file name and the offset that converts its scan IDs to line numbers.

    Scan IDs are consecutive within a block, so lines are numbered without shuffling or sorting them.
    """
    file_window = Window.partitionBy("_url").orderBy("_block_start")
    last_line = extract_first_line_number(path) + F.sum("lines").over(file_window) - 1
    return (
        lines_df.groupBy(*_BLOCK_KEY)
        .agg(F.count("*").alias("lines"), F.max("_scan_id").alias("last_id"))
        .select(
            *_BLOCK_KEY,
            extract_file_name(path).alias("file_name"),
            (last_line - F.col("last_id")).alias("_offset"),
        )
    )
