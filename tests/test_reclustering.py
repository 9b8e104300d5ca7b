from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loopmart.sources.reclustering import recluster
from loopmart.sources.tables import PartitionedTable
from tests.builders import copy_with_interrupted_swap, final_plan, list_parquet_files
from tests.compare import assert_same_rows, collect_rows

SCHEMA = {"district": "bigint", "id": "bigint", "day": "int"}


@pytest.fixture
def fragmented(spark, tmp_path):
    """A table with three day partitions of 3, 3 and 1 files. District 0 has about half the rows."""
    table = PartitionedTable(
        spark, str(tmp_path / "table"), SCHEMA, ["day"], ["district", "id"]
    )
    for start_id in (0, 12_000, 24_000):
        df = spark.range(start_id, start_id + 12_000)
        table.append(
            df.selectExpr("greatest(id % 13 - 6, 0) district", "id", "INT(id % 2) day")
        )
    table.append(spark.range(10).selectExpr("id district", "id", "2 day"))
    return table


def district_ranges(table: PartitionedTable, day: int) -> list[tuple[int, int]]:
    """Return the (min, max) district of each Parquet row group in a day partition."""
    footers = [
        pq.read_metadata(file) for file in Path(table.path).glob(f"day={day}/*.parquet")
    ]
    groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    return [
        (group.column(0).statistics.min, group.column(0).statistics.max)
        for group in groups
    ]


def test_recluster_is_resumable_and_idempotent(fragmented):
    expected_rows = collect_rows(fragmented.read())
    old_files = list_parquet_files(fragmented.path)
    first_run = recluster(fragmented, max_partitions=1)
    assert (first_run.rewritten, first_run.waiting, first_run.before.files) == (
        [1],
        [0],
        7,
    )
    next_run = recluster(fragmented)
    assert (next_run.rewritten, next_run.waiting, next_run.before) == (
        [0],
        [],
        first_run.after,
    )

    files = list_parquet_files(fragmented.path)
    assert next_run.after == (
        3,
        sum(Path(fragmented.path, file).stat().st_size for file in files),
    )
    assert len(files & old_files) == 1
    assert (
        recluster(fragmented).rewritten == []
        and list_parquet_files(fragmented.path) == files
    )
    assert_same_rows(fragmented.read(), expected_rows)
    ranges = district_ranges(fragmented, 0)
    assert sum(low <= 3 <= high for low, high in ranges) <= len(ranges) / 4


def test_skewed_district_is_split_across_evenly_sized_files(fragmented):
    assert recluster(fragmented, rows_per_file=3_000).rewritten == [1, 0]
    files = Path(fragmented.path).glob("day=0/*.parquet")
    assert [pq.read_metadata(file).num_rows for file in files] == [
        pytest.approx(3_000, 0.1)
    ] * 6
    assert recluster(fragmented, rows_per_file=3_000).rewritten == []


def test_recluster_recovers_partition_after_interrupted_swap(fragmented, tmp_path):
    crashed_table = replace(
        fragmented,
        path=copy_with_interrupted_swap(fragmented.path, tmp_path / "b", "day=1"),
    )
    assert recluster(crashed_table).after.files == 3
    assert_same_rows(crashed_table.read(), fragmented.read())


@pytest.mark.parametrize("files_per_day", [1, 4])
def test_large_partitions_use_one_task_per_file_without_shuffle(
    fragmented, files_per_day, monkeypatch
):
    def check_plan_and_replace(table, df, **options):
        assert "Exchange" not in final_plan(df)
        assert df.rdd.getNumPartitions() == 2 * files_per_day
        original_replace_partitions(table, df, **options)

    extra_df = fragmented.spark.range(36_000, 48_000)
    fragmented.append(extra_df.selectExpr("id % 3 district", "id", "INT(id % 2) day"))
    expected_rows = collect_rows(fragmented.read())
    rows_per_file = 24_000 // files_per_day
    original_replace_partitions = PartitionedTable.replace_partitions
    monkeypatch.setattr(PartitionedTable, "replace_partitions", check_plan_and_replace)
    assert recluster(fragmented, rows_per_file=rows_per_file).rewritten == [1, 0]

    files = Path(fragmented.path).glob("day=0/*.parquet")
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert row_counts == [pytest.approx(rows_per_file, 0.1)] * files_per_day
    assert recluster(fragmented, rows_per_file=rows_per_file).rewritten == []
    assert_same_rows(fragmented.read(), expected_rows)
