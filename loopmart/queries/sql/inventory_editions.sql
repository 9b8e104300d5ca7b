-- One inventory row per station and edition date.
SELECT * EXCLUDE (ingest_batch_id, ingest_ts, file_name)
FROM raw_station_meta
QUALIFY row_number() OVER (
    PARTITION BY station_id, meta_effective_date
    ORDER BY ingest_ts DESC, freeway DESC NULLS LAST, direction_of_travel DESC NULLS LAST,
             district DESC NULLS LAST, county_id DESC NULLS LAST, city_id DESC NULLS LAST,
             state_pm DESC NULLS LAST, abs_pm DESC NULLS LAST, latitude DESC NULLS LAST,
             longitude DESC NULLS LAST, length_mi DESC NULLS LAST, station_type DESC NULLS LAST,
             lane_count DESC NULLS LAST, station_name DESC NULLS LAST) = 1
