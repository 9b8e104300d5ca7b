"""Small synthetic input tables that satisfy only the tables' hard constraints.

Values have low cardinality, so ties and duplicate keys are common. One reading is duplicated until
it makes up a third of the table, batch ids are not ordered by ingest time, and any optional value
can be null or extreme.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from loopmart.queries.inputs import INPUT_TABLES
from loopmart.sources.layouts import HOURLY_LAYOUT, INVENTORY_LAYOUT
from tests.builders import arrow_table

STATIONS = [-3, 0, *range(1, 13), 2**40]
BATCHES = {
    "b1": "2024-03-20",
    "b2": "2024-03-22",
    "b3": "2024-03-21",
    "b4": "2024-03-12",
}
DATE_RANGES = (("2019-12-20", 24), ("2022-12-18", 15), ("2024-02-27", 17))
UPLOAD_DATES = (date(2024, 1, 2), date(2024, 4, 3), date(2024, 4, 4))

EDGE_CASE_TIMESTAMPS = [
    "1899-12-31 23:00",
    "1969-12-31 23:30",
    "2014-12-31 23:00",
    "2015-01-01 00:00",
    "2024-03-10 02:00",
    "2024-03-10 02:00:00.000001",
]
EDGE_CASE_READING_VALUES = {
    "district": [None, -1, 0, 7, 99],
    "freeway": [None, -1, 8, 9999],
    "direction_of_travel": [None, "", "n", "N ", "W"],
    "lane_type": [None, "", "ml", "HV"],
    "station_length_mi": [None, 0, -0.5, 999.999],
    "samples": [None, 0],
    "pct_observed": [None, 0, 999.99],
    "total_flow_veh": [None, 0, -1, 99999999.99],
    "avg_occupancy": [None, 0, -1, 1, 1.27],
    "avg_speed_mph": [None, 0, -5, 0.01, 34.99, 35, 65, 100.01, 9999.99],
}
# Deliberately malformed or unusual field values for landing files.
EDGE_CASE_CELLS = [
    *[
        "",
        "NULL",
        "null",
        "Null",
        '""',
        '"NULL"',
        " ",
        "NaN",
        "1e3",
        "0x1F",
        "١٢",
        "--1",
        ".",
    ],
    *[
        " 7 ",
        "+.5",
        "-0.5",
        "5.",
        "2.4999999999",
        '"12"',
        '"1,300"',
        "999.9995",
        "2147483647.5",
    ],
    *[
        "9223372036854775807.4",
        "9223372036854775808",
        "1" * 45,
        "NORTH",
        "é😀",
        '"a""b"',
        '"\t"',
    ],
    *[
        "02/30/2024 07:00:00",
        "1/01/2024 07:00:00",
        "01/01/2024 24:00:00",
        "01/01/2024 07:00:60",
    ],
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    readings = _readings(rng)
    inventory = _make_inventory(rng)
    listing, history = _make_file_listing_and_history(rng)
    tables = {
        "raw_readings": readings + [readings[100]] * (len(readings) // 2),
        "raw_station_meta": inventory + inventory[:20],
        "hour_lines": _make_hourly_lines(rng, readings),
        "meta_lines": _make_inventory_lines(rng, inventory),
        "stage_files": listing,
        "load_history": history,
        "station_dim": _make_station_dim(rng, inventory),
        "freeway_dim": [
            (4, 5, "N", None, 3),
            (90, 8, "n", "by hand", None),
            (7, 1, "S", "SR-1 S"),
        ],
        "districts": [
            (0, "Twin"),
            (7, "Twin"),
            (11, "Twin", "R"),
            (4, "Bay", "R", "X"),
        ],
        "holidays": [
            ("2020-01-01", "New Year", "FEDERAL", None),
            ("2022-12-25", "Christmas", "FEDERAL", True),
            ("2024-03-05", "Road Day", "STATE", False),
        ],
        "sun_times": [(11, 12, day, 450, 990 + day) for day in range(1, 29)],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            arrow_table(INPUT_TABLES[name], rows), folder / f"{name}.parquet"
        )


def _station_location(station_id: int) -> dict:
    return {
        "district": 11 if station_id < 7 else 7,
        "freeway": 5,
        "direction_of_travel": "N" if station_id < 9 else "S",
        "lane_type": {3: "OR", 6: "FR"}.get(station_id, "ML"),
    }


def _readings(rng: random.Random) -> list[dict]:
    times = [
        datetime.fromisoformat(start) + timedelta(hours=hour)
        for start, days in DATE_RANGES
        for hour in range(24 * days)
    ]
    rows = []
    for station_id in STATIONS:
        anomaly_rate = rng.choice([0, 0.002, 0.05])
        station_times = [time for time in times if rng.random() > 2 * anomaly_rate]
        station_times += [
            time + timedelta(minutes=30)
            for time in times
            if rng.random() < anomaly_rate
        ]
        station_times += map(
            datetime.fromisoformat, rng.sample(EDGE_CASE_TIMESTAMPS, 3)
        )
        station_times += [datetime(2036, 2, 7)] * (station_id == 12)
        for time in station_times:
            is_recent = time >= times[-2]
            for _ in range(4 if is_recent else rng.choice([1, 1, 1, 1, 2, 3])):
                row = _make_reading(
                    rng, station_id, time, 0.08 if is_recent else anomaly_rate
                )
                rows.append(row | {"file_row_number": len(rows)})
    return rows


def _make_reading(
    rng: random.Random, station_id: int, time: datetime, anomaly_rate: float
) -> dict:
    batch_id = rng.choice(list(BATCHES)[1:] if station_id > 10 else list(BATCHES))
    is_congested = rng.random() < (0.8 if time.hour in (0, 7, 8, 23) else 0.04)
    row = {
        "ingest_batch_id": batch_id,
        "ingest_ts": datetime.fromisoformat(BATCHES[batch_id])
        + timedelta(minutes=rng.randrange(2)),
        "file_name": rng.choice(["a", "B", "～", "😀"]),
        "station_id": station_id,
        "sample_datetime": time,
        **_station_location(station_id),
        "station_length_mi": 0.125 * rng.randint(1, 8),
        "samples": 360,
        "pct_observed": 50 if station_id == 2 else rng.choice([0, 100, 100]),
        "total_flow_veh": rng.randrange(1000, 1000 + 100 * rng.choice([2, 30]), 100),
        "avg_occupancy": 0.3 if is_congested else rng.choice([0.05, 0.060001]),
        "avg_speed_mph": rng.choice(
            [13, 26, 30.5] if is_congested else [62.25, 64, 65, 70]
        ),
    }
    overrides = {
        name: rng.choice(values)
        for name, values in EDGE_CASE_READING_VALUES.items()
        if rng.random() < anomaly_rate
    }
    return row | overrides


def _make_inventory(rng: random.Random) -> list[dict]:
    rows = []
    for station_id in [*STATIONS[1:], 77, 78]:
        for _ in range(7):
            row = {
                **_station_location(station_id),
                "station_type": _station_location(station_id)["lane_type"],
                "county_id": rng.choice([1, 2]),
                "state_pm": rng.choice(["R1", " 1", None]),
                "abs_pm": rng.choice([0, 0.5, 1, 1, 1.5, 2, 4, 6.001]),
                "latitude": rng.choice([32.7, 32.7, 32.71, 32.72, 32.75, -0.05, 0, 91]),
                "longitude": rng.choice([-117.1] * 6 + [-117.11, 0]),
                "length_mi": 0.5,
                "lane_count": rng.choice([0, 3, 4]),
                "station_name": rng.choice(['Main "St"', " x ", "señal\tB", "n" * 200]),
            }
            rows.append(
                {name: value for name, value in row.items() if rng.random() > 0.04}
                | {
                    "ingest_batch_id": "b1",
                    "ingest_ts": rng.choice(["2024-01-01", "2024-01-02"]),
                    "file_name": "m",
                    "station_id": station_id,
                    "meta_effective_date": rng.choice(
                        ["2020-01-01", "2022-12-25", "2024-03-10"]
                    ),
                }
            )
    return rows + [row | {"meta_effective_date": "2023-01-01"} for row in rows[::3]]


def _make_station_dim(rng: random.Random, inventory: list[dict]) -> list[dict]:
    effective_dates = ["2020-01-01", "2021-01-01", "2022-01-01"]
    return [
        row
        | {
            "station_sk": 3 * index - 10,
            "station_nk": row["station_id"],
            "effective_from": rng.choice(effective_dates),
            "effective_to": rng.choice([None, None, *effective_dates]),
            "is_current": rng.random() < 0.5,
        }
        for index, row in enumerate(rng.sample(inventory, 30) + inventory[:1] * 15)
    ]


def _make_file_lines(rng: random.Random, files: dict, delimiter: str) -> list[tuple]:
    lines = []
    for (name, upload_date), records in files.items():
        for line_no, values in enumerate(records, 1):
            cells = ["" if value is None else str(value) for value in values]
            cells = [
                (
                    '"' + cell.replace('"', '""') + '"'
                    if "\t" in cell or rng.random() < 0.02
                    else cell
                )
                for cell in cells
            ]
            cells = [
                rng.choice(EDGE_CASE_CELLS) if rng.random() < 0.02 else cell
                for cell in cells
            ]
            max_fields = rng.randrange(len(cells)) if rng.random() < 0.04 else 99
            lines.append(
                (
                    name,
                    upload_date,
                    line_no,
                    delimiter.join([*cells, "?", '"'][:max_fields]),
                )
            )
    return lines


def _make_hourly_lines(rng: random.Random, readings: list[dict]) -> list[tuple]:
    files: dict = {}
    for row in readings:
        time = row["sample_datetime"]
        if f"{time:%m-%d}" in ("12-31", "03-10", "03-14"):
            folder = rng.choice(["in", "in box [1]+%41,{é}"])
            extension = rng.choice([".txt", ".txt.gz", ".txt.gz"])
            name = f"{folder}/d11_text_station_hour_{time:%Y_%m}{extension}"
            values = [
                f"{time:%m/%d/%Y %H:%M:%S}",
                *[row[field] for field in HOURLY_LAYOUT.columns][1:],
            ]
            files.setdefault((name, rng.choice(UPLOAD_DATES)), []).append(values)
    return _make_file_lines(rng, files, HOURLY_LAYOUT.delimiter)


def _make_inventory_lines(rng: random.Random, inventory: list[dict]) -> list[tuple]:
    names = [
        "d11_text_meta_2022_12_25.txt",
        "d11_text_meta_2021_01_02.txt",
        "d11_text_meta_2022_13_40.txt",
        "d11_text_meta_latest.txt",
        "2024_03_10/d07_text_meta_2020_01_01.txt",
    ]
    files: dict = {
        ("d04_text_meta_2023_01_01.txt", UPLOAD_DATES[0]): [["only a header"]]
    }
    for row in inventory:
        values = [row.get(field) for field in INVENTORY_LAYOUT.columns]
        files.setdefault((rng.choice(names), rng.choice(UPLOAD_DATES)), []).append(
            values
        )
    return _make_file_lines(rng, files, INVENTORY_LAYOUT.delimiter)


def _make_file_listing_and_history(
    rng: random.Random,
) -> tuple[list[tuple], list[tuple]]:
    names = [
        f"{folder}{name}"
        for folder in ("", "a b/", "d01_text_meta_2020_/", "x")
        for name in (
            "d04_text_station_hour_2024_01.txt.gz",
            "d04_text_station_hour_2023_10_resent.txt.gz",
            "d04_text_station_hour_2024_13.txt.gz",
            "d11_text_station_hour_2024_.txt.gz",
            "d11_text_station_hour_2024_01.txt",
            "D11_text_meta_2023_01_01.txt",
            "d11_text_meta_2023_01_01.txt",
            "d11_text_meta_2023_01_01.txt.tmp",
            "notes.txt",
        )
    ]
    timestamps = ["2024-01-31 23:59:59", "2024-02-01", "2024-03-10 02:30"]
    listing = [(name, rng.randrange(2), rng.choice(timestamps[1:])) for name in names]
    history = [
        (name, rng.randrange(2), rng.choice(timestamps[1:]), rng.choice(timestamps))
        for name in rng.choices([*names, "gone"], k=80)
    ]
    return [
        *listing,
        ("d04_text_station_hour_2023_11.txt.gz", 0, timestamps[0]),
    ], history
