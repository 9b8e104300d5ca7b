"""Tests for parsing individual lines. The malformed lines are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from loopmart.schemas import FILE_LINES
from loopmart.sources.layouts import HOURLY_LAYOUT, INVENTORY_LAYOUT
from loopmart.sources.lines import parse_lines, split_rejects
from tests.builders import table
from tests.compare import collect_rows

VALID_LINE = "03/10/2024 02:00:00,101,11,5,N,ML,.5,360,100,1300,.1,26"

ACCEPTED_CASES = [
    ("sample_datetime", '"03/10/2024 02:00:00"', datetime(2024, 3, 10, 2)),
    ("station_id", " +12.5 ", 13),
    ("station_id", "9223372036854775807.4", 2**63 - 1),
    ("district", "-0.5", -1),
    ("district", "NULL", None),
    ("freeway", '""', None),
    ("freeway", "5.", 5),
    ("direction_of_travel", "n ", "n "),
    ("direction_of_travel", "😀é", "😀é"),
    ("lane_type", '"M,L"', "M,L"),
    ("lane_type", '"a""b"', 'a"b'),
    ("lane_type", '"null"', None),
    ("lane_type", "null", None),
    ("lane_type", "Null", "Null"),
    ("station_length_mi", "999.9994999", Decimal("999.999")),
    ("samples", "0" * 50 + "7", 7),
    ("avg_speed_mph", "-.005", Decimal("-0.01")),
    ("avg_speed_mph", '26,"broken,n/a', Decimal(26)),
]
REJECTED_CASES = [
    ("sample_datetime", "", "MISSING"),
    ("sample_datetime", "02/30/2024 07:00:00", "BAD_TIME"),
    ("sample_datetime", "1/01/2024 07:00:00", "BAD_TIME"),
    ("sample_datetime", "01/01/2024 24:00:00", "BAD_TIME"),
    ("sample_datetime", "01/01/2024 07:00:60", "BAD_TIME"),
    ("sample_datetime", "01/01/2024 07:00:00 ", "BAD_TIME"),
    ("station_id", "null", "MISSING"),
    ("station_id", "9223372036854775808", "OVERFLOW"),
    ("district", "Null", "BAD_NUMBER"),
    ("district", "١٢", "BAD_NUMBER"),
    ("freeway", " ", "BAD_NUMBER"),
    ("direction_of_travel", "NORTH", "TOO_LONG"),
    ("station_length_mi", "999.9995", "OVERFLOW"),
    ("samples", "2147483647.5", "OVERFLOW"),
    ("samples", "-" + "9" * 60, "OVERFLOW"),
    ("pct_observed", ".", "BAD_NUMBER"),
    ("total_flow_veh", '"1,300"', "BAD_NUMBER"),
    ("avg_occupancy", "1e-2", "BAD_NUMBER"),
    ("avg_speed_mph", "NaN", "BAD_NUMBER"),
]


def parse_test_lines(spark, lines, layout=HOURLY_LAYOUT, file_name="f"):
    rows = [(file_name, None, line_no, text) for line_no, text in enumerate(lines, 1)]
    return parse_lines(table(spark, FILE_LINES, rows), layout)


@pytest.fixture(scope="module")
def outcome(spark):
    """Map each (field, text) case to the row parsed from VALID_LINE with that field replaced."""
    cases = [(field, text) for field, text, _ in ACCEPTED_CASES + REJECTED_CASES]
    defaults = dict(zip(HOURLY_LAYOUT.columns, VALID_LINE.split(",")))
    lines = [",".join((defaults | {field: text}).values()) for field, text in cases]
    return dict(zip(cases, parse_test_lines(spark, lines).collect()))


@pytest.mark.parametrize(("field", "text", "value"), ACCEPTED_CASES)
def test_accepts_valid_edge_case_fields(outcome, field, text, value):
    row = outcome[field, text]
    assert (row.reason, row[field]) == (None, value)


@pytest.mark.parametrize(("field", "text", "reason"), REJECTED_CASES)
def test_rejects_lines_with_invalid_fields(outcome, field, text, reason):
    row = outcome[field, text]
    assert (row.field_no, row.reason) == (
        HOURLY_LAYOUT.columns.index(field) + 1,
        reason,
    )


def test_reports_first_error_and_handles_any_line_length(spark):
    lines = [
        "03/10/2024 02:00:00,101",
        "",
        "03/10/2024 02:00:00,101,x,5,NORTH",
        VALID_LINE + ",1" * 50_000,
        VALID_LINE.replace("ML", '"' + 'a""' * 50_000 + '"'),
    ]
    assert collect_rows(
        parse_test_lines(spark, lines).select("field_no", "reason")
    ) == [
        (None, None),
        (1, "MISSING"),
        (3, "BAD_NUMBER"),
        (None, None),
        (6, "TOO_LONG"),
    ]


def test_inventory_header_is_skipped_regardless_of_content(spark):
    lines = ["7", "8" + "\t" * 13 + '"Main\t""St"""\tnote', "x"]
    parsed_df = parse_test_lines(
        spark, lines, INVENTORY_LAYOUT, "in/d04_text_meta_2024_03_30.txt"
    )
    accepted_df, rejected_df = split_rejects(parsed_df, INVENTORY_LAYOUT)
    assert collect_rows(
        accepted_df.select("station_id", "meta_effective_date", "station_name")
    ) == [(8, date(2024, 3, 30), 'Main\t"St"')]
    assert collect_rows(rejected_df.select("line_no")) == [(3,)]


@pytest.mark.parametrize("name", ["meta_latest.txt", "2024_13_40/meta_2024_03_30.txt"])
def test_first_date_in_inventory_file_name_must_be_valid(spark, name):
    parsed_df = parse_test_lines(spark, ["header", "8"], INVENTORY_LAYOUT, name).filter(
        "line_no = 2"
    )
    assert collect_rows(parsed_df.select("reason")) == [("NO_EDITION_DATE",)]
