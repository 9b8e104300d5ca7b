import random
from decimal import Decimal

from loopmart.schemas import RAW_INVENTORY
from loopmart.traffic.network import STRETCH_MI, match_ramps_to_mainline
from tests.builders import table
from tests.compare import assert_same_rows


def test_ramps_match_nearest_mainline_station_across_bucket_boundaries(spark):
    rng = random.Random(0)
    stations = [
        {
            "station_id": station_id,
            "freeway": rng.randrange(12),
            "direction_of_travel": "N",
            "station_type": rng.choice(["ML", "OR", "FR", "HV"]),
            "abs_pm": STRETCH_MI * rng.randint(-1, 2) + Decimal(rng.randint(-8, 8)) / 4,
        }
        for station_id in range(600)
    ]
    mainline = [station for station in stations if station["station_type"] == "ML"]
    expected = []
    for ramp in stations:
        distance, nearest_id = min(
            (abs(station["abs_pm"] - ramp["abs_pm"]), station["station_id"])
            for station in mainline
            if station["freeway"] == ramp["freeway"]
        )
        if ramp["station_type"] in ("OR", "FR") and distance <= 1:
            expected.append((ramp["station_id"], ramp["station_type"], nearest_id))
    assert_same_rows(
        match_ramps_to_mainline(table(spark, RAW_INVENTORY, stations)), expected
    )
