from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loopmart.sources.tables import PartitionedTable, SnapshotTable
from tests.builders import (
    copy_with_interrupted_swap,
    simulate_uncommitted_append,
    list_parquet_files,
    table,
)
from tests.compare import assert_same_rows

SCHEMA = {"district": "bigint", "day": "date"}
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def by_day(spark, tmp_path):
    return PartitionedTable(
        spark, str(tmp_path / "a [table]"), SCHEMA, ["day"], ["district"]
    )


def test_unwritten_table_reads_as_empty(spark, tmp_path, by_day):
    snapshot_table = SnapshotTable(spark, str(tmp_path / "none"), SCHEMA)
    for df in (by_day.read(), by_day.read_partitions([MONDAY]), snapshot_table.read()):
        assert df.dtypes == list(SCHEMA.items()) and df.isEmpty()


def test_replace_partitions_preserves_other_partitions_and_can_read_from_target(
    spark, by_day
):
    by_day.append(table(spark, SCHEMA, [(1, MONDAY), (2, TUESDAY)]))
    existing_df = by_day.read_partitions([TUESDAY, WEDNESDAY])
    by_day.replace_partitions(existing_df.selectExpr("district + 5 AS district", "day"))
    by_day.replace_partitions(by_day.read_partitions([]))
    assert_same_rows(by_day.read(), [(1, MONDAY), (7, TUESDAY)])


def test_rewrite_truncates_partitions_without_new_rows(spark, by_day):
    by_day.append(table(spark, SCHEMA, [(1, MONDAY), (2, TUESDAY), (3, WEDNESDAY)]))
    new_df = table(spark, SCHEMA, [(4, TUESDAY)])
    with pytest.raises(ValueError, match="emptied partition"):
        by_day.rewrite(by_day.read(), new_df)
    by_day = replace(by_day, never_null="district")
    by_day.rewrite(by_day.read_partitions([MONDAY, TUESDAY]), new_df)
    assert_same_rows(by_day.read(), [(4, TUESDAY), (3, WEDNESDAY)])
    by_day.append(table(spark, SCHEMA, [(5, MONDAY)]))
    assert_same_rows(by_day.read_partitions([MONDAY]), [(5, MONDAY)])


def test_small_partition_is_written_as_one_sorted_file(spark, by_day):
    by_day.append(
        table(spark, SCHEMA, [(i % 7, MONDAY) for i in range(100)]).repartition(4)
    )
    [file] = list_parquet_files(by_day.path)
    districts = pq.ParquetFile(Path(by_day.path) / file).read()["district"].to_pylist()
    assert districts == sorted(districts)


def test_skewed_partition_is_written_by_multiple_tasks(spark, by_day, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    df = spark.range(100_000, numPartitions=8)
    by_day.append(df.selectExpr("xxhash64(id) AS district", f"DATE '{MONDAY}' AS day"))
    assert len(list_parquet_files(by_day.path)) > 1


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(
    spark, by_day
):
    assert by_day.compact() == []
    rows = [(1, MONDAY), (1, MONDAY), (2, MONDAY), (3, TUESDAY)]
    for row in rows:
        by_day.append(table(spark, SCHEMA, [row]))
    files_before = list_parquet_files(by_day.path)

    assert by_day.compact(max_small_files=2) == [MONDAY]
    files_after = list_parquet_files(by_day.path)
    assert len(files_after) == 2 and len(files_after & files_before) == 1
    assert_same_rows(by_day.read(), rows)


def test_append_does_not_commit_files_from_failed_append(spark, by_day, tmp_path):
    df = table(spark, SCHEMA, [(1, MONDAY)])
    resumed_table = replace(by_day, path=f"{tmp_path}/again")
    by_day.append(df)
    simulate_uncommitted_append(resumed_table.path, by_day.path)
    resumed_table.append(df)
    assert_same_rows(resumed_table.read(), [(1, MONDAY)])


def test_recover_restores_partition_once_after_interrupted_swap(
    spark, by_day, tmp_path
):
    by_day.append(table(spark, SCHEMA, [(1, MONDAY), (2, TUESDAY)]))
    crashed_table = replace(
        by_day,
        path=copy_with_interrupted_swap(by_day.path, tmp_path / "b", f"day={MONDAY}"),
    )
    with pytest.raises(RuntimeError, match="recover"):
        crashed_table.append(table(spark, SCHEMA, [(3, MONDAY)]))
    crashed_table.recover()
    crashed_table.append(table(spark, SCHEMA, [(3, MONDAY)]))
    crashed_table.recover()
    assert_same_rows(crashed_table.read(), [(1, MONDAY), (2, TUESDAY), (3, MONDAY)])


def test_recover_ignores_staged_overwrite_with_unfinished_tasks(
    spark, by_day, tmp_path
):
    by_day.append(table(spark, SCHEMA, [(1, MONDAY)]))
    staging_table = replace(by_day, path=f"{by_day.path}/.spark-staging-0")
    staging_table.append(table(spark, SCHEMA, [(2, MONDAY)]))
    Path(staging_table.path, "_temporary").mkdir()
    by_day.recover()
    assert_same_rows(by_day.read(), [(1, MONDAY)])


def test_failed_snapshot_write_keeps_previous_version_current(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path / "dimension"), SCHEMA)
    existing_df = snapshot_table.write(table(spark, SCHEMA, [(1, MONDAY)]))
    with pytest.raises(Exception, match="lost"):
        snapshot_table.write(
            existing_df.selectExpr("BIGINT(raise_error('lost')) AS district", "day")
        )
    assert_same_rows(snapshot_table.read(), [(1, MONDAY)])

    snapshot_table.write(existing_df.selectExpr("district + 1 AS district", "day"))
    assert_same_rows(snapshot_table.read(), [(2, MONDAY)])
    assert [Path(version_dir).name for version_dir in snapshot_table.superseded()] == [
        "v00000001"
    ]
