"""Column names and Spark SQL types of every table, in column order.

A schema is a plain mapping, so ``*SCHEMA`` unpacks its column names and ``|`` extends it.
All timestamps are wall-clock values without a time zone.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

READING_KEY = {"station_id": "bigint", "sample_datetime": "timestamp_ntz"}
ROAD_KEY = {"freeway": "bigint", "direction_of_travel": "string"}
MEASURES = {
    "samples": "int",
    "pct_observed": "decimal(5,2)",
    "total_flow_veh": "decimal(10,2)",
    "avg_occupancy": "decimal(8,6)",
    "avg_speed_mph": "decimal(6,2)",
}
READING_VALUES = {
    "district": "bigint",
    **ROAD_KEY,
    "lane_type": "string",
    "station_length_mi": "decimal(6,3)",
    **MEASURES,
}
INVENTORY_VALUES = {
    **ROAD_KEY,
    "district": "bigint",
    "county_id": "bigint",
    "city_id": "bigint",
    "state_pm": "string",
    "abs_pm": "decimal(8,3)",
    "latitude": "decimal(9,6)",
    "longitude": "decimal(9,6)",
    "length_mi": "decimal(6,3)",
    "station_type": "string",
    "lane_count": "int",
    "station_name": "string",
}
BATCH_KEY = {"ingest_batch_id": "string"}

# Source of a raw row. Deduplication keeps the reading that sorts highest on these columns in order.
LINEAGE = {
    "ingest_ts": "timestamp_ntz",
    "file_name": "string",
    "file_row_number": "bigint",
}

# Landing area
FILE_LINES = {
    "file_name": "string",
    "upload_date": "date",
    "line_no": "bigint",
    "line_text": "string",
}
FILE_LISTING = {
    "file_name": "string",
    "size_bytes": "bigint",
    "modified_at": "timestamp_ntz",
}
LOAD_HISTORY = FILE_LISTING | {"loaded_at": "timestamp_ntz"}

# Staging
RAW_READINGS = BATCH_KEY | LINEAGE | READING_KEY | READING_VALUES
INVENTORY_KEY = {"station_id": "bigint", "meta_effective_date": "date"}
RAW_INVENTORY = {
    **BATCH_KEY,
    "ingest_ts": "timestamp_ntz",
    "file_name": "string",
    **INVENTORY_KEY,
    **INVENTORY_VALUES,
}
QUARANTINE = {
    **BATCH_KEY,
    "kind": "string",
    **LINEAGE,
    "field_no": "int",
    "reason": "string",
    "line_text": "string",
}
STAGED_READINGS = READING_KEY | READING_VALUES | BATCH_KEY
SAMPLE_DATE = {"sample_date": "date"}
DROPPED_READINGS = (
    STAGED_READINGS | {"fate": "string", "reason": "string"} | SAMPLE_DATE
)

# Dimensions
STATION_TRACKED_ATTRIBUTES = ROAD_KEY | {"district": "bigint", "station_type": "string"}
STATION_PROFILES = {
    "station_id": "bigint",
    "last_sample": "timestamp_ntz",
} | STATION_TRACKED_ATTRIBUTES
STATIONS = {
    "station_sk": "bigint",
    "station_nk": "bigint",
    **INVENTORY_VALUES,
    "effective_from": "timestamp_ntz",
    "effective_to": "timestamp_ntz",
    "is_current": "boolean",
    "created_at": "timestamp_ntz",
}
VERSIONED_STATIONS = {
    "station_sk": "bigint",
    "station_nk": "bigint",
    "version_no": "int",
} | STATIONS
FREEWAYS = {
    "freeway_sk": "bigint",
    "freeway_number": "bigint",
    "direction_of_travel": "string",
    "freeway_label": "string",
    "district": "bigint",
    "created_at": "timestamp_ntz",
}
DISTRICTS = {
    "district_sk": "bigint",
    "district_name": "string",
    "region": "string",
    "hq_city": "string",
}
HOLIDAYS = {
    "holiday_date": "date",
    "holiday_name": "string",
    "holiday_type": "string",
    "is_travel_heavy": "boolean",
}
DATES = {
    "date_sk": "int",
    "full_date": "date",
    "year": "int",
    "quarter": "int",
    "month": "int",
    "month_name": "string",
    "day_of_month": "int",
    "day_of_week": "int",
    "day_name": "string",
    "week_of_year": "int",
    "is_weekend": "boolean",
}
HOURS = {
    "hour_sk": "int",
    "hour_label": "string",
    "peak_period": "string",
    "is_peak": "boolean",
    "is_daylight_approx": "boolean",
}
SUN_TIMES = {
    "district": "bigint",
    "month_no": "int",
    "day_no": "int",
    "sunrise_minute": "int",
    "sunset_minute": "int",
}

# Facts. Natural keys are stored alongside surrogate keys: they take very little space in
# sorted Parquet and let most reports avoid a join to the growing station dimension.
SURROGATE_KEYS = {"station_sk": "bigint", "freeway_sk": "bigint"}
STATION_VERSION_KEY = {"station_id": "bigint", "version_no": "int"}
FACT_DIMENSION_KEYS = ROAD_KEY | {"district_sk": "bigint", "posted_date_sk": "int"}
FACT_VALUES = {
    **FACT_DIMENSION_KEYS,
    "hour_sk": "int",
    **MEASURES,
    "free_flow_speed_mph": "decimal(6,2)",
    "delay_min_per_veh": "decimal(8,3)",
    "delay_veh_hours": "decimal(12,3)",
    "vmt": "decimal(14,3)",
    "vht": "decimal(14,3)",
}
LOAD_METADATA = BATCH_KEY | {"loaded_at": "timestamp_ntz"}
FACTS = {
    "traffic_hour_sk": "decimal(38,0)",
    **SURROGATE_KEYS,
    **STATION_VERSION_KEY,
    "sample_datetime": "timestamp_ntz",
    **FACT_VALUES,
    **LOAD_METADATA,
}
DAILY_MEASURES = {
    "hours_observed": "bigint",
    "total_flow_veh": "decimal(14,2)",
    "avg_occupancy": "decimal(8,6)",
    "avg_speed_mph": "decimal(6,2)",
    "peak_hour_speed_mph": "decimal(6,2)",
    "total_delay_veh_hours": "decimal(14,3)",
    "total_vmt": "decimal(16,3)",
    "total_vht": "decimal(16,3)",
}
DAILY_ROLLUP = (
    SURROGATE_KEYS
    | STATION_VERSION_KEY
    | FACT_DIMENSION_KEYS
    | DAILY_MEASURES
    | LOAD_METADATA
)

# Facts and rollup without surrogate keys and load timestamps, which differ between warehouses.
VERSIONED_FACTS = STATION_VERSION_KEY | READING_KEY | FACT_VALUES | BATCH_KEY
VERSIONED_DAILY_ROLLUP = (
    STATION_VERSION_KEY | FACT_DIMENSION_KEYS | DAILY_MEASURES | BATCH_KEY
)


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())
