"""Tests for per-lane fields using synthetic lines, some deliberately malformed."""

from decimal import Decimal

from loopmart.sources.lanes import parse_lane_readings
from loopmart.sources.layouts import HOURLY_LAYOUT
from loopmart.sources.lines import parse_lines
from loopmart.traffic.lanes import compute_lane_balance
from tests.builders import table
from tests.compare import assert_same_rows

STATION_FIELDS = "01/01/2024 07:00:00,101,11,5,N,ML,1,360,100,1300,.1,26"


def lanes_of(spark, *suffixes):
    df = table(
        spark,
        {"line_text": "string"},
        [(STATION_FIELDS + suffix,) for suffix in suffixes],
    )
    return parse_lane_readings(parse_lines(df, HOURLY_LAYOUT))


def test_padding_is_skipped_and_malformed_fields_are_null(spark):
    lanes_df = lanes_of(
        spark, "", ",,,", ',"1,300",.1,1e2,NULL,,null," +7.005 "', "," * 1500 + ",9"
    )
    assert_same_rows(
        lanes_df.select("lane_no", "lane_flow_veh", "lane_occupancy", "lane_speed_mph"),
        [
            (1, None, Decimal("0.1"), None),
            (3, Decimal("7.01"), None, None),
            (501, 9, None, None),
        ],
    )


def test_lane_balance_identifies_zero_flow_lane(spark):
    lanes_df = lanes_of(spark, ",100,.1,60,0,0,,200,.1,50", ",300,.1,40,0,0,,-1,.1,50")
    assert_same_rows(
        compute_lane_balance(lanes_df).drop("station_id"),
        [
            (1, 2, 0, 400, 45.0, 2 / 3, 5 / 3),
            (2, 2, 2, 0, None, 0.0, 0.0),
            (3, 1, 0, 200, 50.0, 1 / 3, 5 / 3),
        ],
    )
