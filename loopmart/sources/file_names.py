"""Extract metadata from the paths of landed files.

A landing area has the folders ``hourly`` and ``meta``, and ``file_name`` is a file's path relative
to the landing area. Files may be nested at any depth, and may be grouped by upload date::

    hourly/2024-04-02/inbox/d04_text_station_hour_2024_03.txt.gz

A file may also land as part files, which tasks can write and read in parallel. It is then a folder
in Spark's ``partitionBy`` layout, and still counts as one logical file under its unescaped name::

    hourly/file=<escaped name>/first_line=<line number>/<part>

A name too long for one folder continues in subfolders: ``more1=~<escaped text>`` and so on.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loopmart.sources import folders
from loopmart.sources.layouts import LAYOUTS, FileLayout

_CONTINUATION_PATTERN = r"/more\d+=~"
_PART_PATTERN = (
    rf"/file=([^/]+(?:{_CONTINUATION_PATTERN}[^/]*)*)/first_line=(-?\d+)/[^/]+\z"
)
_KIND_AND_UPLOAD_DATE_PATTERN = r"\A[^/]+/(?:(\d{4}-\d\d-\d\d)/)?"


def landing_relative_path(
    spark: SparkSession, landing_path: str, path: Column
) -> Column:
    """Convert a full path to a path relative to the landing area."""
    scheme_and_host = r"\A[^/]*+(?://[^/]*+)?+"
    landing_prefix = rf"(?:/[^/]++){{{folders.depth(spark, landing_path)}}}/"
    return F.regexp_replace(path, scheme_and_host + landing_prefix, "")


def percent_decode(text: Column) -> Column:
    """Decode %XX escapes, preserving plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def extract_file_name(path: Column) -> Column:
    """Return the ``file_name`` of a landing-relative path, mapping parts to their logical file."""
    folder = F.regexp_replace(path, _PART_PATTERN, "/")
    name = F.regexp_extract(path, _PART_PATTERN, 1)
    return F.concat(
        folder, percent_decode(F.regexp_replace(name, _CONTINUATION_PATTERN, ""))
    )


def extract_first_line_number(path: Column) -> Column:
    """Return a part's starting line number within its logical file, or 1 for an unsplit file."""
    return F.coalesce(
        F.regexp_extract(path, _PART_PATTERN, 2).try_cast("bigint"), F.lit(1)
    )


def landing_file_name(layout: FileLayout) -> Column:
    """Build an upload's landing-relative path from its ``file_name`` and ``upload_date``."""
    return F.concat_ws("/", F.lit(layout.kind), "upload_date", "file_name")


def upload_date() -> Column:
    """Extract the upload date from ``file_name``, or null if it has no date folder."""
    return F.regexp_extract("file_name", _KIND_AND_UPLOAD_DATE_PATTERN, 1).try_cast(
        "date"
    )


def original_file_name() -> Column:
    """Strip the kind and upload date folders from ``file_name`` to recover the original name."""
    return F.regexp_replace("file_name", _KIND_AND_UPLOAD_DATE_PATTERN, "")


def classify_files(files: DataFrame) -> DataFrame:
    """Add ``kind``, ``district`` and ``year`` columns parsed from the basename of ``file_name``.

    A file that matches no export name pattern gets kind ``other``, a null district and year 0.
    """
    patterns = {layout.kind: rf"(?:\A|/){layout.name_pattern}\z" for layout in LAYOUTS}

    def extract_ints(group_index: int) -> list[Column]:
        matches = [
            F.regexp_extract("file_name", pattern, group_index)
            for pattern in patterns.values()
        ]
        return [F.nullif(text, F.lit("")).cast("int") for text in matches]

    kinds = [
        F.when(F.col("file_name").rlike(pattern), kind)
        for kind, pattern in patterns.items()
    ]
    return files.withColumns(
        {
            "kind": F.coalesce(*kinds, F.lit("other")),
            "district": F.coalesce(*extract_ints(1)),
            "year": F.coalesce(*extract_ints(2), F.lit(0)),
        }
    )
