"""Temporary storage in the shared directory for intermediate results of corpus jobs."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loopmart.operators.materialize import checkpoint, get_shared_dir
from loopmart.sources.folders import escape_glob, temporary_folder

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and release its upstream shuffle files."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        # Spark reads this setting when a DataFrame is created, not when it is executed.
        df = df.select("*")
    return checkpoint(df)


@contextmanager
def scratch_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes a DataFrame as a Parquet table, deleted on context exit.

    Unlike a checkpoint, the table compresses well and supports column pruning.
    """
    with temporary_folder(spark, f"{get_shared_dir(spark)}/{purpose}") as temp_dir:

        def materialize(df: DataFrame) -> DataFrame:
            path = f"{temp_dir}/{uuid.uuid4().hex}"
            with _shuffle_cleanup_enabled(spark):
                df.write.parquet(path, compression="zstd")
            return spark.read.schema(df.schema).parquet(escape_glob(path))

        yield materialize


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of shuffle files, which otherwise stay on disk until GC."""
    if spark.conf.get(_RELEASE_SHUFFLES).lower() == "true":
        yield
        return
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, "false")
