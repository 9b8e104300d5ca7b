"""Restore landing files from an archive table that stores one row per line.

The restored files are regular text files, gzipped if the name ends in ``.gz``, so an archived
upload can be replayed through the standard load.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopmart.sources.layouts import FileLayout

LINES_PER_PART = 200_000

# A character takes up to four bytes, and file systems limit names to 255 bytes.
_CHARACTERS_PER_FOLDER = 60


def list_upload_dates(archive_df: DataFrame) -> list[date]:
    """Return the distinct upload dates in the archive, in ascending order."""
    return sorted(
        row.upload_date for row in archive_df.select("upload_date").distinct().collect()
    )


def restore_files(
    archive_df: DataFrame,
    landing_dir: str,
    layout: FileLayout,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write the archived files to a landing directory, each under its upload date.

    Files are split into parts so that no single task writes or reads all of a large file. A gap in
    the archived line numbers starts a new part, which preserves the numbering without filler lines.
    """
    line_no = F.col("line_no")
    lines_df = archive_df.withColumns(
        {
            "name": F.concat_ws("/", "upload_date", "file_name"),
            "block": line_no - F.pmod(line_no - 1, lines_per_part),
        }
    )
    is_gzip = F.col("name").endswith(".gz")
    num_partitions = int(
        archive_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def write_parts(gzipped: bool, max_name_length: int) -> None:
        first_chunk, *extra_chunks = (
            F.substring("name", start, _CHARACTERS_PER_FOLDER)
            for start in range(1, max_name_length + 1, _CHARACTERS_PER_FOLDER)
        )
        path_cols = {"file": first_chunk}
        path_cols |= {
            f"more{i}": F.concat(F.lit("~"), chunk)
            for i, chunk in enumerate(extra_chunks, 1)
        }
        block_window = Window.partitionBy("name", "block").orderBy(line_no)
        is_part_start = ~F.lag(line_no).over(block_window).eqNullSafe(line_no - 1)
        (
            lines_df.filter(is_gzip == gzipped)
            # Per-file overhead dominates, so fix the partition count to stop AQE coalescing by size.
            .repartition(num_partitions, "name", "block")
            .withColumn("first_line", F.when(is_part_start, line_no))
            .withColumns(
                {"first_line": F.max("first_line").over(block_window), **path_cols}
            )
            .sortWithinPartitions(*path_cols, "first_line", line_no)
            .select(*path_cols, "first_line", "line_text")
            .write.mode("append")
            .partitionBy(*path_cols, "first_line")
            .text(f"{landing_dir}/{layout.kind}", "gzip" if gzipped else "none")
        )

    for gzipped, max_name_length in (
        lines_df.groupBy(is_gzip).agg(F.max(F.length("name"))).collect()
    ):
        write_parts(gzipped, max_name_length)
