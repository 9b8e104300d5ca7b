"""Tests for listing, selecting, reading and restoring files in the landing area."""

import gzip
import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from loopmart.plans.ingest import record_loaded
from loopmart.queries.file_loads import hourly_files_ingest, hourly_files_rejects
from loopmart.queries.inputs import RUN_TS, InputTables
from loopmart.schemas import FILE_LINES, FILE_LISTING, LOAD_HISTORY
from loopmart.sources.landing import (
    filter_files_by_year,
    list_files,
    select_files_to_load,
    resolve_years,
)
from loopmart.sources.layouts import HOURLY_LAYOUT
from loopmart.sources.line_archive import restore_files
from loopmart.sources.text_files import parse_files, scan_files
from tests.builders import write_landing_file, table
from tests.compare import assert_same_rows, collect_rows

LANDED_FILES = [
    "hourly/d04_text_station_hour_2018_01.txt.gz",
    "hourly/2024-04-02/x/d04_text_station_hour_2021_01.txt.gz",
    "hourly/d04_text_station_hour_2022_01.txt",
    "hourly/d04_text_meta_2021_01_01.txt",
    "meta/d04_text_meta_2020_01_01.txt",
]


@pytest.fixture
def listing(spark):
    return table(
        spark, FILE_LISTING, [(name, 1, "2024-01-01") for name in LANDED_FILES]
    )


def scan_all_files(spark, landing):
    files = list_files(spark, landing).collect()
    return scan_files(spark, [path for file in files for path in file.paths])


@pytest.mark.parametrize("spread", [False, True])
def test_lines_are_numbered_per_file_regardless_of_splits(
    spark, landing, configure, spread
):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    configure("spark.sql.files.openCostInBytes", 1)
    line_endings = {
        "hourly/a.txt": "\n",
        "hourly/b c+%20[1]{é,}.txt": "\r\n",
        "hourly/x/a.gz": "\n",
    }
    for name, newline in line_endings.items():
        write_landing_file(
            landing,
            name,
            newline.join(f"01/01/2024 07:00:00,{i}" for i in range(1, 301)),
        )

    scanned_df = scan_all_files(spark, landing)
    assert scanned_df.drop("line_text").distinct().count() > len(line_endings)
    assert_same_rows(
        parse_files(scanned_df, landing, HOURLY_LAYOUT, spread).select(
            "file_name", "line_no", "station_id"
        ),
        [(name, i, i) for name in line_endings for i in range(1, 301)],
    )


def test_archive_round_trip_preserves_file_name_line_number_and_text(spark, landing):
    rng = random.Random(0)
    names = ["a b/f.gz", "f.txt", "f.txt/g", "_hidden: 1+1=%41.gz", "../../outside.txt"]
    names += ["a folder/" * 30 + "f.txt", "😀" * 150 + "/more1=~/f.gz"]
    texts = {i: rng.choice(["señal", "", 'a,"b"', f"line\r{i}"]) for i in range(1, 200)}
    lines = [line for line in texts.items() if rng.random() < 0.97] + [
        (10**12, "far off")
    ]
    rows = [(name, "2024-04-02", *line) for name in names for line in lines]
    rng.shuffle(rows)
    restore_files(
        table(spark, FILE_LINES, rows), landing, HOURLY_LAYOUT, lines_per_part=64
    )

    restored_names = [f"hourly/2024-04-02/{name}" for name in names]
    listing_df = list_files(spark, landing).selectExpr("file_name", "size(paths)")
    num_parts = sum(
        line_no % 64 == 1 or line_no - 1 not in dict(lines) for line_no, _ in lines
    )
    assert_same_rows(listing_df, [(name, num_parts) for name in restored_names])
    parsed_df = parse_files(scan_all_files(spark, landing), landing, HOURLY_LAYOUT)
    assert_same_rows(
        parsed_df.select("file_name", "line_no", "line_text"),
        [(name, *line) for name in restored_names for line in lines],
    )


def test_every_archived_line_is_either_ingested_or_rejected(spark, tmp_path):
    valid = "01/01/2024 07:00:00,101,11,5,N,ML,1,360,100,1300,.1,26"
    name = "nested/" * 40 + "f.txt"
    texts = {
        1: f"\ufeff{valid}",
        2: f"{valid}\r",
        3: "bad\r",
        9: f"\ufeff{valid}\r",
        50_000: "",
    }
    rows = [(name, "2024-04-02", *line) for line in texts.items()]
    table(spark, FILE_LINES, rows).write.parquet(f"{tmp_path}/hour_lines.parquet")

    accepted_df = hourly_files_ingest(spark, str(tmp_path)).select(
        "file_name", "file_row_number"
    )
    rejected_df = hourly_files_rejects(spark, str(tmp_path)).select(
        "line_no", "line_text"
    )
    assert_same_rows(accepted_df, [(name, 1), (name, 2), (name, 9)])
    assert_same_rows(rejected_df, [(3, "bad\r"), (50_000, "")])


def test_restored_file_compression_matches_extension(spark, landing):
    rows = [(name, "2024-04-02", 1, name) for name in ("f.txt", "f.txt.gz")]
    restore_files(table(spark, FILE_LINES, rows), landing, HOURLY_LAYOUT)
    [txt_path], [gz_path] = (
        list(Path(landing).rglob(glob)) for glob in ("part*.txt", "part*.gz")
    )
    assert txt_path.read_bytes() == b"f.txt\n"
    assert gzip.decompress(gz_path.read_bytes()) == b"f.txt.gz\n"


def test_restore_prevents_path_traversal(spark, landing, tmp_path):
    archive_df = table(spark, FILE_LINES, [("../../../f.txt", "2024-04-02", 1, "x")])
    restore_files(archive_df, landing, HOURLY_LAYOUT)
    assert list(tmp_path.iterdir()) == [Path(landing)]


def test_missing_landing_area_returns_empty_listing(spark, landing):
    assert list_files(spark, landing).isEmpty()


def test_selects_new_changed_and_expired_files(spark):
    now = datetime(2024, 4, 5)
    modified_at = "2024-01-01"
    names = ("new", "grown", "old", "done")
    files_df = table(spark, FILE_LISTING, [(name, 5, modified_at) for name in names])
    retention_cutoff = now - timedelta(days=64)
    history_df = table(
        spark,
        LOAD_HISTORY,
        [
            ("grown", 4, modified_at, now),
            ("old", 5, modified_at, retention_cutoff - timedelta(seconds=1)),
            ("old", 6, modified_at, now),
            ("done", 5, modified_at, retention_cutoff),
        ],
    )
    assert dict(
        collect_rows(
            select_files_to_load(files_df, history_df, now).select(
                "file_name", "reason"
            )
        )
    ) == {
        "new": "NEW",
        "grown": "CHANGED",
        "old": "EXPIRED",
    }
    assert select_files_to_load(files_df, history_df, now, memory=None).count() == 2


def test_rerun_skips_files_recorded_in_load_history(spark, sample_tables, warehouse):
    inputs = InputTables(spark, sample_tables)
    history = warehouse.load_history
    history.append(
        inputs["load_history"].selectExpr("*", "'imported' AS ingest_batch_id")
    )
    selected_df = select_files_to_load(inputs["stage_files"], history.read(), RUN_TS)
    assert not selected_df.isEmpty()
    record_loaded(warehouse, selected_df, "b1", RUN_TS)
    assert select_files_to_load(inputs["stage_files"], history.read(), RUN_TS).isEmpty()


def test_year_specs_resolve_to_sorted_distinct_years(listing):
    assert resolve_years(["2022", "2020-2023", "2018"], listing) == [
        2018,
        2020,
        2021,
        2022,
        2023,
    ]
    assert resolve_years(["all"], listing) == [2018, 2021]


@pytest.mark.parametrize("spec", ["2023-2020", "23", "2020-", "ALL", ""])
def test_rejects_invalid_year_specs(listing, spec):
    with pytest.raises(ValueError):
        resolve_years([spec], listing)


def test_year_filter_selects_only_standard_exports_for_requested_years(listing):
    selected_df = filter_files_by_year(listing, [2020, 2021, 2022])
    assert_same_rows(
        selected_df.select("file_name"), [(LANDED_FILES[1],), (LANDED_FILES[4],)]
    )
