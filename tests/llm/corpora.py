"""Small test corpora built from synthetic text."""

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_DOC_ID = 2**63 - 1

# Internal and output column names that could collide with columns in a user's table.
CONFLICTING_COLUMNS = (
    "_doc _fields _found _identity _rank _reputation _seat _shard _shared _site _variant"
    " a.b count doc node rank row size variant"
).split()


def table(
    spark: SparkSession, rows: Iterable[Sequence], **types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with the given column types and at most three partitions."""
    records = [dict(zip(types, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(types))
    ).coalesce(3)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create documents from (id, text) rows, with each conflicting column set to its own name."""
    return with_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.string())
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def check_and_collect_results(df: DataFrame, *columns: str) -> list[tuple]:
    """Assert that the conflicting columns are preserved, then return ``columns`` as sorted rows."""
    records = df.toArrow().to_pylist()
    assert all(row[name] == name for row in records for name in CONFLICTING_COLUMNS)
    return sort_rows(tuple(row[name] for name in columns) for row in records)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def random_text(rng: Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate ``num_words`` random lowercase words."""
    word_ids = (rng.randrange(vocabulary) + 26**3 for _ in range(num_words))
    return " ".join(
        "".join(chr(97 + n // 26**i % 26) for i in range(4)) for n in word_ids
    )


def edge_case_documents() -> list[tuple]:
    """Return documents with nulls, blanks, unusual characters, long text, duplicate ids and rows."""
    rng = Random(7)
    passage = "\n".join(random_text(rng, 12) for _ in range(3))
    long_text = "\n".join(random_text(rng, 60) for _ in range(500))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r"),
        (9004, "x"),
        (9005, f"Ünï\u00a0cödé 😀 İẞ K\x00\u2028 {passage}\r\n\n"),
        (9006, long_text),
        (9007, "y" * 300 + " " + "y" * 299 + "z"),
        (9008, passage),
        (9008, passage),
        (9009, random_text(rng, 30)),
        (9009, f"{random_text(rng, 30)}\n{passage}"),
        (-9010, "the same the same " * 40),
        (None, passage),
        (None, None),
    ]


def read_sample_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    values = pq.read_table(
        f"{folder}/{name}.parquet", columns=list(columns)
    ).to_pydict()
    return list(zip(*values.values()))


def find_marked_runs(mask: Sequence[bool]) -> list[dict]:
    """Return the half-open range of each maximal run of true values in ``mask``."""
    padded = [False, *mask, False]
    boundaries = [
        index for index in range(len(mask) + 1) if padded[index] != padded[index + 1]
    ]
    return [
        {"start": start, "end": end}
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]
