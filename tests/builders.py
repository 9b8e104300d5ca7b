"""Helpers for building small tables and landing files from synthetic test data."""

import gzip
import re
import shutil
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loopmart import schemas

_PRIMITIVE_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

DEFAULT_READING = {
    "ingest_batch_id": "b1",
    "ingest_ts": "2024-04-01",
    "file_name": "a.txt",
    "station_id": 1,
    "sample_datetime": "2024-01-01 07:00",
    "district": 11,
    "freeway": 5,
    "direction_of_travel": "N",
    "lane_type": "ML",
    "station_length_mi": 1,
    "samples": 360,
    "pct_observed": 100,
    "total_flow_veh": 1300,
    "avg_occupancy": 0.1,
    "avg_speed_mph": 52,
}


def arrow_table(schema: schemas.Schema, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from mappings or tuples.

    Missing values become null. Dates and timestamps may be given as ISO strings.
    """
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    return pa.table(
        {
            name: pa.array(
                [_coerce_value(row.get(name), dtype) for row in records],
                _arrow_type(dtype),
            )
            for name, dtype in schema.items()
        }
    )


def table(spark: SparkSession, schema: schemas.Schema, rows: Iterable) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schemas.to_ddl(schema))


def raw_readings(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build raw readings from per-row overrides of ``DEFAULT_READING``, numbered in file order."""
    records = [
        {**DEFAULT_READING, "file_row_number": row_number, **row}
        for row_number, row in enumerate(rows, 1)
    ]
    return table(spark, schemas.RAW_READINGS, records)


def write_landing_file(landing_dir: str, name: str, text: str) -> None:
    """Write a file to the landing directory, gzipping it if its name ends in ``.gz``."""
    path = Path(landing_dir) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
    )


def list_parquet_files(folder: str) -> set[Path]:
    """Return the relative paths of Parquet files under a folder. Spark never reuses file names."""
    return {path.relative_to(folder) for path in Path(folder).rglob("*.parquet")}


def simulate_uncommitted_append(table_dir: str, committed_table_dir: str) -> None:
    """Leave task output in ``_temporary``, as if an append had failed before the job commit."""
    task_dir = Path(table_dir, "_temporary/0/task_202402010000000000_0001_m_000000")
    shutil.copytree(committed_table_dir, task_dir, ignore=shutil.ignore_patterns("_*"))


def copy_with_interrupted_swap(folder: str, target_dir: Path, partition: str) -> str:
    """Copy tables, simulating a crash between deleting a partition and moving in the staged one."""
    partition_dir = Path(folder, partition)
    shutil.copytree(
        folder,
        target_dir,
        ignore=lambda path, _: [partition_dir.name]
        * (Path(path) == partition_dir.parent),
    )
    shutil.copytree(
        partition_dir,
        (target_dir / partition).parent / ".spark-staging-0" / partition_dir.name,
    )
    return str(target_dir)


def final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _arrow_type(dtype: str) -> pa.DataType:
    return _PRIMITIVE_TYPES.get(dtype) or pa.decimal128(
        *map(int, re.findall(r"\d+", dtype))
    )


def _coerce_value(value: object, dtype: str) -> object:
    if value is not None and dtype.startswith("decimal"):
        return Decimal(str(value))
    if isinstance(value, str) and dtype in ("date", "timestamp_ntz"):
        return (date if dtype == "date" else datetime).fromisoformat(value)
    return value
