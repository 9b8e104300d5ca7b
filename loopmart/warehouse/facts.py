"""Hourly facts and their daily rollup."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopmart.functions.aggregates import hourly_total, mean, alias_columns
from loopmart.functions.clock import epoch_micros, timestamp_ntz_literal
from loopmart.functions.measures import STANDARD_DELAY, DelayModel, Measures
from loopmart.operators.hour_sets import build_hour_sets, exclude_hour_sets
from loopmart.operators.materialize import BROADCAST_LIMIT_BYTES, estimate_total_bytes
from loopmart.schemas import (
    DAILY_MEASURES,
    FACT_DIMENSION_KEYS,
    LOAD_METADATA,
    ROAD_KEY,
    STATION_VERSION_KEY,
    SURROGATE_KEYS,
)
from loopmart.warehouse.dates import STANDARD_CALENDAR, Calendar


def derive_facts(
    readings: DataFrame,
    model: DelayModel = STANDARD_DELAY,
    calendar: Calendar = STANDARD_CALENDAR,
) -> DataFrame:
    """Add the district, date and hour keys and the delay and travel measures to readings."""
    measures = Measures(model)
    return calendar.with_key(readings).withColumns(
        {
            "district_sk": F.zeroifnull("district"),
            "hour_sk": F.hour("sample_datetime"),
            "free_flow_speed_mph": model.free_flow_speed(),
            "delay_min_per_veh": measures.delay_minutes(),
            "delay_veh_hours": measures.delay_vehicle_hours(),
            "vmt": measures.vehicle_miles(),
            "vht": measures.vehicle_hours(),
        }
    )


class KeyLookup:
    """Surrogate key lookup against a snapshot of the station and freeway dimensions.

    Size is estimated eagerly. If ``is_small``, both are broadcast to avoid shuffling the readings.
    """

    def __init__(self, stations: DataFrame, freeways: DataFrame):
        self._stations = stations.filter("is_current").selectExpr(
            "station_nk AS station_id", "station_sk", "version_no"
        )
        self._roads = freeways.selectExpr(
            "freeway_number AS freeway", "direction_of_travel", "freeway_sk"
        )
        self.is_small = (
            estimate_total_bytes(self._stations, self._roads) <= BROADCAST_LIMIT_BYTES
        )

    def resolve(self, readings: DataFrame) -> DataFrame:
        """Join each reading to its station's current version and to its own freeway direction.

        A reading whose road is null or not in the dimension is dropped.
        """
        roads, stations = self._roads, self._stations
        if self.is_small:
            roads = F.broadcast(roads)
            stations = F.broadcast(stations)
        return readings.join(roads, list(ROAD_KEY)).join(stations, "station_id")


def unloaded_readings(
    keyed_readings: DataFrame, existing_facts: DataFrame
) -> DataFrame:
    """Return the readings that have no existing fact for their station version and timestamp."""
    return exclude_hour_sets(
        keyed_readings, build_hour_sets(existing_facts, "station_sk"), "station_sk"
    )


def with_fact_key(facts: DataFrame) -> DataFrame:
    """Add a unique, deterministic key that packs the station version and timestamp into one number.

    No sequence is needed. Eighteen digits cover more than 30,000 years of microseconds.
    """
    key = F.col("station_sk").cast("decimal(19,0)") * 10**18 + epoch_micros()
    return facts.withColumn("traffic_hour_sk", key)


def roll_up(facts: DataFrame) -> DataFrame:
    """Aggregate facts by station version, road, district and date, keeping any surrogate keys.

    ``peak_hour_speed_mph`` is the speed of the day's slowest hour.
    """
    surrogate_keys = [key for key in SURROGATE_KEYS if key in facts.columns]
    types = DAILY_MEASURES
    measures = {
        "hours_observed": F.count("*"),
        "total_flow_veh": hourly_total("total_flow_veh", types["total_flow_veh"]),
        "avg_occupancy": mean("avg_occupancy", types["avg_occupancy"]),
        "avg_speed_mph": mean("avg_speed_mph", types["avg_speed_mph"]),
        "peak_hour_speed_mph": F.min("avg_speed_mph"),
        "total_delay_veh_hours": hourly_total(
            "delay_veh_hours", types["total_delay_veh_hours"]
        ),
        "total_vmt": hourly_total("vmt", types["total_vmt"]),
        "total_vht": hourly_total("vht", types["total_vht"]),
    }
    return facts.groupBy(
        *surrogate_keys, *STATION_VERSION_KEY, *FACT_DIMENSION_KEYS
    ).agg(*alias_columns(measures))


def roll_up_with_audit_columns(facts: DataFrame) -> DataFrame:
    """Roll up stored facts with the audit columns of each date's latest batch, as a load would."""
    audit_values = facts.select("posted_date_sk", *LOAD_METADATA).distinct()
    latest_audit = audit_values.groupBy("posted_date_sk").agg(
        F.max(F.struct(*LOAD_METADATA)).alias("stamp")
    )
    # Safe to broadcast: the number of date keys is bounded by the calendar.
    audit_by_date = F.broadcast(latest_audit.select("posted_date_sk", "stamp.*"))
    return roll_up(facts).join(audit_by_date, "posted_date_sk")


def get_facts_on_affected_dates(facts: DataFrame, batch_id: str) -> DataFrame:
    """Return the facts from all batches for the dates to which the given batch added a fact."""
    affected_dates = (
        facts.filter(F.col("ingest_batch_id") == batch_id)
        .select("posted_date_sk")
        .distinct()
    )
    # Safe to broadcast: the number of date keys is bounded by the calendar.
    return facts.join(F.broadcast(affected_dates), "posted_date_sk", "left_semi")


def add_audit_columns(df: DataFrame, batch_id: str, run_ts: datetime) -> DataFrame:
    """Add the batch ID and load timestamp to fact or rollup rows."""
    return df.withColumns(
        {"ingest_batch_id": F.lit(batch_id), "loaded_at": timestamp_ntz_literal(run_ts)}
    )
