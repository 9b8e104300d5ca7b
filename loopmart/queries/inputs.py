"""Input table readers and shared settings for the built-in jobs."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loopmart import schemas
from loopmart.operators.materialize import checkpoint, new_scratch_dir
from loopmart.reports.views import bottlenecks
from loopmart.sources.tables import SnapshotTable, read_parquet
from loopmart.warehouse.derived import BatchHistory, SingleLoad
from loopmart.warehouse.staging import latest_inventory
from loopmart.warehouse.stations import enrich_stations
from loopmart.warehouse.store import Warehouse

# Use a fixed run timestamp so job output is reproducible.
RUN_TS = datetime(2024, 4, 5)
BATCH_ID = f"{RUN_TS:%Y%m%d_%H%M%S}"

INPUT_TABLES = {
    "raw_readings": schemas.RAW_READINGS,
    "raw_station_meta": schemas.RAW_INVENTORY,
    "hour_lines": schemas.FILE_LINES,
    "meta_lines": schemas.FILE_LINES,
    "stage_files": schemas.FILE_LISTING,
    "load_history": schemas.LOAD_HISTORY,
    "station_dim": schemas.STATIONS,
    "freeway_dim": schemas.FREEWAYS,
    "districts": schemas.DISTRICTS,
    "holidays": schemas.HOLIDAYS,
    "sun_times": schemas.SUN_TIMES,
}


class InputTables:
    """Reader that exposes ``<data_dir>/<table>.parquet`` as ``inputs["<table>"]``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def __getitem__(self, table_name: str) -> DataFrame:
        return read_parquet(
            self._spark,
            f"{self._data_dir}/{table_name}.parquet",
            INPUT_TABLES[table_name],
        )

    @cached_property
    def one_load(self) -> SingleLoad:
        """Warehouse tables derived by loading all raw readings as a single batch."""
        return SingleLoad(self["raw_readings"])

    @cached_property
    def one_load_by_time(self) -> SingleLoad:
        """``one_load`` clustered by timestamp, for comparing stations at the same point in time."""
        return SingleLoad(self["raw_readings"], cluster_by="sample_datetime")

    @cached_property
    def history(self) -> BatchHistory:
        """Warehouse tables derived by loading the raw readings incrementally, batch by batch."""
        return BatchHistory(self["raw_readings"])

    @cached_property
    def inventory(self) -> DataFrame:
        """The latest inventory record for each station."""
        return latest_inventory(self["raw_station_meta"])

    def bottlenecks(self, load: SingleLoad | BatchHistory) -> DataFrame:
        """Return the load's bottlenecks, enriched with station names and locations from inventory.

        The result is checkpointed because a sort samples its input and would compute it twice.
        """
        stations_df = enrich_stations(load.stations, self.inventory)
        return checkpoint(bottlenecks(load.daily, stations_df, self["districts"]))


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, new_scratch_dir(spark, "warehouse"))


def materialize_table(df: DataFrame, table_name: str) -> DataFrame:
    """Write a DataFrame to a new table in the shared scratch directory and read it back."""
    spark = df.sparkSession
    return SnapshotTable(
        spark, new_scratch_dir(spark, table_name), dict(df.dtypes)
    ).write(df)
