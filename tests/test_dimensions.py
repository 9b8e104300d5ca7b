from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from loopmart import schemas
from loopmart.operators.materialize import checkpoint
from loopmart.queries import maintenance
from loopmart.reports.views import bottlenecks
from loopmart.warehouse import seeds
from loopmart.warehouse.census import collect_station_stats
from loopmart.warehouse.derived import SingleLoad
from loopmart.warehouse.freeways import merge_freeways
from loopmart.warehouse.stations import enrich_stations, merge_stations
from tests.builders import raw_readings, table
from tests.compare import assert_same_rows, connect, collect_rows

NOW = datetime(2024, 4, 5)
LATER = datetime(2024, 4, 6)
DEFAULT_STATION_ATTRIBUTES = {
    "freeway": 5,
    "direction_of_travel": "N",
    "district": 11,
    "station_type": "ML",
}


def stations(spark, *rows):
    defaults = DEFAULT_STATION_ATTRIBUTES | {
        "version_no": 1,
        "effective_from": "2020-01-01",
        "is_current": True,
    }
    keyed_rows = [
        defaults | {"station_sk": key, **row} for key, row in enumerate(rows, 1)
    ]
    return table(spark, schemas.VERSIONED_STATIONS, keyed_rows)


def test_scd2_merge_versions_only_changed_stations_and_is_idempotent(spark):
    existing_df = stations(
        spark,
        {"station_nk": 1, "district": -1, "station_type": ""},
        {"station_nk": 2, "freeway": 8},
        {"station_nk": 3, "is_current": False},
        {"station_nk": 4},
    )
    source_rows = [
        DEFAULT_STATION_ATTRIBUTES | {"station_id": station} for station in (2, 3, 5)
    ]
    source_rows.append(
        DEFAULT_STATION_ATTRIBUTES
        | {"station_id": 1, "district": None, "station_type": None}
    )
    profiles_df = table(spark, schemas.STATION_PROFILES, source_rows)

    merged_df = checkpoint(merge_stations(existing_df, profiles_df, NOW))
    assert_same_rows(
        merged_df.select(
            "station_nk", "version_no", "is_current", "effective_to", "station_name"
        ),
        [
            (1, 1, True, None, None),
            (2, 1, False, NOW, None),
            (2, 2, True, None, "Station 2"),
            (3, 1, False, None, None),
            (3, 2, True, None, "Station 3"),
            (4, 1, True, None, None),
            (5, 1, True, None, "Station 5"),
        ],
    )
    assert_same_rows(merge_stations(merged_df, profiles_df, LATER), merged_df)


def test_enrichment_overwrites_current_rows_without_nulling_names(spark):
    base_row = {"station_nk": 1, "station_name": "Old", "latitude": 32}
    existing_df = stations(
        spark, base_row | {"is_current": False}, base_row, base_row | {"station_nk": 2}
    )
    inventory_rows = [
        {"station_id": 1, "lane_count": 4, "freeway": 8},
        {"station_id": 9},
    ]
    enriched_df = enrich_stations(
        existing_df, table(spark, schemas.RAW_INVENTORY, inventory_rows)
    )
    assert_same_rows(
        enriched_df.select(
            "station_sk", "station_name", "latitude", "lane_count", "freeway"
        ),
        [(1, "Old", 32, None, 5), (2, "Old", None, 4, 5), (3, "Old", 32, None, 5)],
    )


def test_freeway_merge_is_insert_only_and_idempotent(spark):
    freeways_df = table(spark, schemas.FREEWAYS, [(40, 5, "N", "by hand")])
    stations_df = stations(
        spark,
        {"station_nk": 1},
        {"station_nk": 2, "direction_of_travel": "n"},
        {"station_nk": 3, "freeway": None},
        {"station_nk": 4, "freeway": 8, "is_current": False},
    )
    merged_df = checkpoint(merge_freeways(freeways_df, stations_df, NOW))
    assert_same_rows(merged_df.select("freeway_label"), [("by hand",), ("SR-5 n",)])
    assert_same_rows(merge_freeways(merged_df, stations_df, LATER), merged_df)


@pytest.mark.parametrize(
    ("other_stations_road", "expected"), [(5, {5, 8}), (15, {8, 15}), (None, {8})]
)
def test_roads_come_only_from_latest_deduplicated_readings(
    spark, other_stations_road, expected
):
    readings = [
        {"freeway": 5},
        {"freeway": 8},
        {"freeway": 94, "sample_datetime": "2023-01-01"},
        {"freeway": other_stations_road, "station_id": 2},
        {"freeway": 8, "station_id": 3},
    ]
    roads_df = collect_station_stats(raw_readings(spark, readings)).roads
    assert_same_rows(roads_df, [(freeway, "N") for freeway in expected])


def test_bottleneck_requires_at_least_ten_days(spark):
    readings = [
        {"station_id": n_days, "sample_datetime": datetime(2024, 1, 1 + day)}
        for n_days in (9, 10)
        for day in range(n_days)
    ]
    load = SingleLoad(raw_readings(spark, readings))
    bottlenecks_df = bottlenecks(
        load.daily, load.stations, seeds.build_district_dimension(spark)
    )
    assert collect_rows(bottlenecks_df.select("station_id", "sum_delay_veh_hours")) == [
        (10, 50)
    ]


def test_holiday_calendar_matches_reference(spark, data_dir):
    fixed_holidays = {
        (1, 1): True,
        (6, 19): False,
        (7, 4): True,
        (11, 11): False,
        (12, 25): True,
    }
    nth_monday_holidays = {(1, 3): False, (2, 3): False, (9, 1): True, (10, 2): False}
    expected = {}
    for day in (
        date(2022, 1, 1) + timedelta(days=offset) for offset in range(5 * 365 + 1)
    ):
        month_week = (day.month, (day.day + 6) // 7)
        if (day.month, day.day) in fixed_holidays:
            expected[day] = ("FEDERAL", fixed_holidays[day.month, day.day])
        elif (day.month, day.day) == (3, 31):
            expected[day] = ("STATE", False)
        elif day.weekday() == 0 and month_week in nth_monday_holidays:
            expected[day] = ("FEDERAL", nth_monday_holidays[month_week])
        elif day.weekday() == 0 and (day.month, (day + timedelta(days=7)).month) == (
            5,
            6,
        ):
            expected[day] = ("FEDERAL", True)
        elif day.weekday() == 3 and month_week == (11, 4):
            expected |= {
                day: ("FEDERAL", True),
                day + timedelta(days=1): ("STATE", True),
            }
    for day, (_, is_travel_heavy) in list(expected.items()):
        if day.weekday() >= 5:
            expected[day + timedelta(days=2 * day.weekday() - 11)] = (
                "OBSERVED",
                is_travel_heavy,
            )
    del expected[date(2021, 12, 31)], expected[date(2026, 7, 3)]

    readings = (
        connect(data_dir)
        .sql("SELECT sample_datetime::DATE FROM raw_readings")
        .fetchall()
    )
    counts = Counter(day for (day,) in readings)
    holidays_df = maintenance.holiday_calendar(spark, data_dir)
    assert len(expected) == 70
    assert_same_rows(
        holidays_df.drop("holiday_name"),
        [(day, *attrs, counts[day]) for day, attrs in expected.items()],
    )
    names = {
        row.holiday_name.removesuffix(" (Observed)") for row in holidays_df.collect()
    }
    assert len(names) == 13
