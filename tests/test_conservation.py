from datetime import date

import pytest

from loopmart import schemas
from loopmart.traffic.conservation import compute_flow_balance, get_link_members
from tests.builders import raw_readings, table
from tests.compare import assert_same_rows

INVENTORY = {"station_id": "bigint", "station_type": "string", "abs_pm": "decimal(8,3)"}


def make_road_inventory(spark, direction, stations):
    return table(
        spark, INVENTORY | schemas.ROAD_KEY, [(*row, 5, direction) for row in stations]
    )


@pytest.mark.parametrize(
    "direction, expected",
    [("N", [(1, 12), (1, 13), (3, 14)]), ("S", [(2, 11), (2, 12), (4, 13)])],
)
def test_ramp_at_station_postmile_is_assigned_to_upstream_link(
    spark, direction, expected
):
    mainline = [
        (1, "ML", 19.5),
        (2, "ML", 20.5),
        (3, "ML", 20.5),
        (4, "ML", 21),
        (5, "ML", 30),
    ]
    ramps = [
        (11, "OR", 19.5),
        (12, "FR", 19.9),
        (13, "OR", 20.5),
        (14, "OR", 21),
        (15, "FR", 25),
    ]
    members_df = get_link_members(
        make_road_inventory(spark, direction, mainline + ramps)
    )
    assert_same_rows(
        members_df.filter("role IN ('on', 'off')")["link_id", "station_id"], expected
    )


def test_flow_balance_uses_only_timestamps_reported_by_all_stations(spark):
    inventory_df = make_road_inventory(
        spark, "N", [(1, "ML", 1), (2, "ML", 2), (3, "OR", 1.5)]
    )
    flows_by_day = {
        1: (90, 110, 10),
        2: (90, 111, 10),
        3: (90, 100, -1),
        4: (None, None, 10),
    }
    readings = [
        {
            "station_id": station,
            "sample_datetime": f"2024-01-0{day} 07:00",
            "total_flow_veh": flow,
        }
        for day, station_flows in flows_by_day.items()
        for station, flow in enumerate(station_flows, 1)
    ]
    balance_df = compute_flow_balance(raw_readings(spark, readings), inventory_df)
    assert_same_rows(
        balance_df.select(
            "sample_date", "upstream_flow_veh", "imbalance_veh", "is_balanced"
        ),
        [
            (date(2024, 1, 1), 90, 10, True),
            (date(2024, 1, 2), 90, 11, False),
            (date(2024, 1, 3), 0, None, None),
        ],
    )
