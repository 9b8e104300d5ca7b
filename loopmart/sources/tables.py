"""Parquet tables with fixed schemas. Each table has one writer at a time."""

import secrets
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from loopmart.schemas import Schema, to_ddl
from loopmart.sources import folders

SMALL_FILE_BYTES = 8 * 1024 * 1024

# Target number of row groups per file, so that each covers a narrow range of the sort column.
ROW_GROUPS_PER_FILE = 16
ROW_GROUP_ROWS = (2_000, 125_000)


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read Parquet with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(to_ddl(schema)).parquet(folders.escape_glob(path))


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_exprs = [
        f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in schema.items()
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small local relation, which has a known size and needs no Python workers to read."""
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    if not records:
        return empty_table(spark, schema)
    return spark.createDataFrame(pa.Table.from_pylist(records), to_ddl(schema))


@dataclass(frozen=True)
class PartitionedTable:
    """A large table stored as sorted files, with one directory per partition.

    Filters on ``partition_by`` prune partitions, and filters on the first ``sort_by`` column skip
    row groups and pages using their statistics. Writes shuffle by partition unless ``arranged``
    indicates that each task already holds only a few partitions. Pass ``partition_rows``, the row
    count of the largest partition being written, to size the row groups accordingly.

    Dynamic partition overwrite only replaces partitions that receive a row. An emptied partition
    therefore holds one placeholder row of nulls, which reads filter out on the ``never_null`` column.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: Sequence[str]
    sort_by: Sequence[str] = ()
    never_null: str | None = None
    _lock: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return folders.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist yet."""
        if not self.exists():
            return empty_table(self.spark, self.schema)
        return self._without_blanks(read_parquet(self.spark, self.path, self.schema))

    def read_partitions(self, values: Iterable[object], level: int = 0) -> DataFrame:
        """Read the rows for the given values of one partition column, without listing other files."""
        pattern = self._pattern(values, level)
        if not folders.glob_exists(self.spark, pattern):
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.path
        )
        return self._without_blanks(reader.parquet(pattern))

    def has_partition(self, value: object) -> bool:
        """Return whether a partition exists for a value of the first partition column."""
        return folders.glob_exists(self.spark, self._pattern([value]))

    def missing_partitions[T](self, values: Collection[T]) -> set[T]:
        """Return the given values of the first partition column that have no partition."""
        paths = folders.glob_paths(self.spark, self._pattern(values))
        existing_values = {path.rpartition("=")[2] for path in paths}
        return {value for value in values if str(value) not in existing_values}

    def append(
        self,
        df: DataFrame,
        *,
        arranged: bool = False,
        partition_rows: int | None = None,
    ) -> None:
        """Append rows as new files, leaving existing files unchanged.

        Hadoop commits everything in the working directory for its attempt ID. Each append uses its
        own ID, so it cannot commit task output left behind by a crashed append.
        """
        writer = self._writer(df, arranged, partition_rows).mode("append")
        attempt_id = 1 + secrets.randbelow(2**31 - 1)
        with self._sole_writer():
            writer.option("mapreduce.job.application.attempt.id", attempt_id).parquet(
                self.path
            )

    def replace_partitions(
        self,
        df: DataFrame,
        *,
        arranged: bool = False,
        partition_rows: int | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and keep the others.

        ``df`` may read from this table: partitions are swapped only after every task has succeeded.
        """
        with self._sole_writer():
            _overwrite_partitions(self._writer(df, arranged, partition_rows), self.path)

    def rewrite(
        self,
        old_df: DataFrame,
        new_df: DataFrame,
        *,
        arranged: bool = False,
        sized_by: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions in ``new_df`` and empty those that appear only in ``old_df``.

        Both happen in one write. ``new_df`` is counted first, so checkpoint it if it is expensive,
        or pass a cheaper DataFrame with exactly the same partitions as ``sized_by``.
        """
        if self.never_null is None:
            raise ValueError(
                f"{self.path} has no column by which to tell an emptied partition"
            )
        partition_cols = list(self.partition_by)
        row_counts = (
            (new_df if sized_by is None else sized_by)
            .groupBy(*partition_cols)
            .count()
            .collect()
        )
        partition_schema = {name: self.schema[name] for name in partition_cols}
        new_partitions_df = literal_table(
            self.spark, [row[:-1] for row in row_counts], partition_schema
        )
        placeholders_df = (
            old_df.select(*partition_cols)
            .distinct()
            .join(new_partitions_df, partition_cols, "left_anti")
        )
        self.replace_partitions(
            new_df.select(*self.schema).unionByName(
                placeholders_df, allowMissingColumns=True
            ),
            arranged=arranged,
            partition_rows=max((row["count"] for row in row_counts), default=0),
        )

    def recover(self) -> None:
        """Complete an overwrite whose job crashed while swapping partitions.

        Spark deletes each old partition and then moves the new one into place. New partitions that
        were not moved yet remain intact in its staging directory.
        """
        for staging_dir in self._interrupted_swaps():
            reader = self.spark.read.schema(to_ddl(self.schema)).option(
                "basePath", staging_dir
            )
            pattern = f"{folders.escape_glob(staging_dir)}/{self.partition_by[0]}=*"
            if folders.glob_exists(self.spark, pattern):
                _overwrite_partitions(
                    self._writer(reader.parquet(pattern), arranged=False), self.path
                )
            folders.touch(self.spark, f"{staging_dir}/_RECOVERED")

    def compact(self, max_small_files: int = 4) -> list:
        """Compact partitions that have too many small files into fewer, sorted files.

        Returns the values of the first partition column that were rewritten.
        """
        if not self.exists():
            return []
        self.recover()
        small_files_df = self.read().filter(
            F.col("_metadata.file_size") < SMALL_FILE_BYTES
        )
        fragmented_df = (
            small_files_df.groupBy(*self.partition_by)
            .agg(F.count_distinct("_metadata.file_name").alias("files"))
            .filter(F.col("files") > max_small_files)
        )
        values = sorted({row[0] for row in fragmented_df.collect()})
        if values:
            self.replace_partitions(self.read_partitions(values))
        return values

    def _without_blanks(self, df: DataFrame) -> DataFrame:
        return df.filter(F.isnotnull(self.never_null)) if self.never_null else df

    def _interrupted_swaps(self) -> list[str]:
        """List unrecovered staging directories that hold the committed output of all tasks."""
        staging_dirs = []
        for name in folders.list_child_names(self.spark, self.path, ".spark-staging-*"):
            contents = folders.list_child_names(self.spark, f"{self.path}/{name}")
            if contents and {"_temporary", "_RECOVERED"}.isdisjoint(contents):
                staging_dirs.append(f"{self.path}/{name}")
        return staging_dirs

    @contextmanager
    def _sole_writer(self) -> Iterator[None]:
        """Serialize writes across threads, and raise if an interrupted overwrite needs recovery."""
        with self._lock:
            if self._interrupted_swaps():
                raise RuntimeError(
                    f"a write to {self.path} was interrupted: recover it first"
                )
            yield

    def _writer(
        self, df: DataFrame, arranged: bool, partition_rows: int | None = None
    ) -> DataFrameWriter:
        df = df.selectExpr(*self.schema)
        if not arranged:
            # Rebalancing gives a small partition one file and spreads a large one over many tasks.
            df = df.hint("rebalance", *self.partition_by)
        min_rows, max_rows = ROW_GROUP_ROWS
        rows_per_group = (
            max_rows
            if partition_rows is None
            else partition_rows // ROW_GROUPS_PER_FILE
        )
        return (
            df.sortWithinPartitions(*self.partition_by, *self.sort_by)
            .write.partitionBy(*self.partition_by)
            .option("compression", "zstd")
            .option(
                "parquet.block.row.count.limit",
                min(max(rows_per_group, min_rows), max_rows),
            )
        )

    def _pattern(self, values: Iterable[object], level: int = 0) -> str:
        parent_glob = "".join(f"{name}=*/" for name in self.partition_by[:level])
        choices = ",".join(folders.escape_glob(str(value)) for value in values)
        return f"{folders.escape_glob(self.path)}/{parent_glob}{self.partition_by[level]}={{{choices}}}"


@dataclass(frozen=True)
class SnapshotTable:
    """A table that writes each full snapshot to a new versioned directory.

    Readers use the latest version with a ``_SUCCESS`` marker. A new snapshot can therefore be
    computed from the previous one, and a failed write is never visible.
    """

    spark: SparkSession
    path: str
    schema: Schema

    def read(self) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame if there is none."""
        df = self.read_if_written()
        return empty_table(self.spark, self.schema) if df is None else df

    def read_if_written(self) -> DataFrame | None:
        """Read the current snapshot, or return ``None`` if there is none."""
        current_dir = self._current_folder()
        return (
            read_parquet(self.spark, current_dir, self.schema) if current_dir else None
        )

    def write(self, df: DataFrame, *, arranged: bool = False) -> DataFrame:
        """Write ``df`` as the current snapshot and return it read back from storage.

        Rows are rebalanced into well-sized files, unless ``arranged`` says a shuffle just did so.
        """
        versions = folders.list_child_names(self.spark, self.path, "v[0-9]*")
        version_dir = f"{self.path}/v{int(versions[-1][1:]) + 1 if versions else 1:08d}"
        df = df.selectExpr(*self.schema)
        (df if arranged else df.hint("rebalance")).write.parquet(version_dir)
        # Some clusters configure Spark not to write this marker.
        folders.touch(self.spark, f"{version_dir}/_SUCCESS")
        return read_parquet(self.spark, version_dir, self.schema)

    def superseded(self) -> list[str]:
        """List the directories of older snapshots and failed writes, which no new reader will open."""
        version_dirs = folders.glob_paths(
            self.spark, f"{folders.escape_glob(self.path)}/v[0-9]*"
        )
        current_dir = self._current_folder() or ""
        return [
            version_dir for version_dir in version_dirs if version_dir < current_dir
        ]

    def _current_folder(self) -> str | None:
        markers = folders.glob_paths(
            self.spark, f"{folders.escape_glob(self.path)}/v*/_SUCCESS"
        )
        return markers[-1].removesuffix("/_SUCCESS") if markers else None


def _overwrite_partitions(writer: DataFrameWriter, path: str) -> None:
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
