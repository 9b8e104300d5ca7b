import random
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest

from loopmart.functions.aggregates import hourly_total, mean, total
from loopmart.functions.clock import epoch_micros, timestamp_ntz_literal
from loopmart.functions.measures import DelayModel
from loopmart.warehouse.facts import derive_facts
from tests.builders import raw_readings, table
from tests.compare import collect_rows

INPUTS = ("avg_speed_mph", "station_length_mi", "total_flow_veh")
MEASURES = ("delay_min_per_veh", "delay_veh_hours", "vmt", "vht")


def compute_measures(spark, cases, model=DelayModel()):
    readings_df = raw_readings(spark, [dict(zip(INPUTS, case)) for case in cases])
    return collect_rows(derive_facts(readings_df, model).select(*MEASURES))


@pytest.mark.parametrize(
    ("reading", "expected"),
    [
        pytest.param(
            (30, 0.5, 6000), ("0.538", "53.846", "3000", "100"), id="congested"
        ),
        pytest.param((65, 0.5, 1000), ("0", "0", "500", "7.692"), id="at free flow"),
        pytest.param(
            (72.5, 1.2, 1000), ("0", "0", "1200", "16.552"), id="above free flow"
        ),
        pytest.param((None, 0.5, 400), (None, None, "200", None), id="no speed"),
        pytest.param((0, 0.5, 400), (None, None, "200", None), id="zero speed"),
        pytest.param((50, None, 1300), ("0.138", "3", "650", "13"), id="no length"),
        pytest.param((40, 1, None), ("0.577", "0", "0", "0"), id="no flow"),
        pytest.param((-5, 1, 100), ("0", "0", "100", "-20"), id="negative speed"),
        pytest.param(
            (130, 1, -130), ("0", "1", "-130", "-1"), id="two negative factors"
        ),
        pytest.param(
            (64, 0.125, 0.02), ("0.002", "0", "0.003", "0"), id="half goes up"
        ),
        pytest.param(
            (0.01, 999, 99999999), (None, None, "99899999001", None), id="too large"
        ),
    ],
)
def test_worked_examples(spark, reading, expected):
    assert compute_measures(spark, [reading]) == [
        tuple(text and Decimal(text) for text in expected)
    ]


def test_measures_equal_exact_fractions_rounded_once(spark):
    rng = random.Random(0)

    def random_decimal(precision, scale):
        unscaled = rng.randrange(1, 10 ** rng.randint(1, precision)) * rng.choice(
            [1, 1, 1, -1]
        )
        return Decimal(unscaled).scaleb(-scale)

    def round_or_null(value, precision):
        unscaled = int(abs(value) * 1000 + Fraction(1, 2))
        return (
            Decimal(unscaled if value > 0 else -unscaled).scaleb(-3)
            if unscaled < 10**precision
            else None
        )

    cases = [
        (random_decimal(6, 2), random_decimal(6, 3), random_decimal(10, 2))
        for _ in range(3000)
    ]
    # Add each type's boundary values, plus round numbers that often produce rounding ties.
    speeds = ("-9999.99", "-0.01", "0.01", "13", "26", "52", "64.99", "130", "9999.99")
    lengths = ("-999.999", "0.001", "0.013", "0.125", "999.999")
    flows = ("-99999999.99", "-10", "0.02", "1.3", "10", "130", "99999999.99")
    cases += [tuple(map(Decimal, case)) for case in product(speeds, lengths, flows)]
    for case, actual in zip(cases, compute_measures(spark, cases), strict=True):
        speed, length, flow = map(Fraction, case)
        delay_hours = (1 / speed - Fraction(1, 65)) * length
        assert actual == (
            round_or_null(max(delay_hours * 60, 0), 8),
            round_or_null(max(delay_hours * flow, 0), 12),
            round_or_null(flow * length, 14),
            round_or_null(flow * length / speed, 14),
        ), case


def test_free_flow_speed_and_default_length_are_configurable(spark):
    model = DelayModel(free_flow_mph=Decimal(60), default_length_mi=Decimal(2))
    assert compute_measures(spark, [(30, None, 600)], model) == [(2, 20, 1200, 40)]


def test_surrogate_keys_use_wall_clock_time_and_calendar_range(spark):
    timestamps = [
        "2024-03-10 02:00",
        "2014-12-31 23:59",
        "2030-12-31 23:00",
        "2031-01-01 00:00",
    ]
    df = raw_readings(
        spark, [{"sample_datetime": ts, "district": None} for ts in timestamps]
    )
    assert collect_rows(
        derive_facts(df).select("posted_date_sk", "hour_sk", "district_sk")
    ) == [
        (20240310, 2, 0),
        (19000101, 23, 0),
        (20301231, 23, 0),
        (19000101, 0, 0),
    ]


@pytest.mark.parametrize(
    "moment",
    [
        datetime(2024, 3, 10, 2, 30, 1, 7),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime.max,
    ],
)
def test_timestamp_arithmetic_ignores_session_time_zone(spark, moment):
    df = spark.range(1).select(timestamp_ntz_literal(moment).alias("sample_datetime"))
    micros = (moment - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    assert collect_rows(df.select("*", epoch_micros())) == [(moment, micros)]


@pytest.mark.parametrize("add_up", [total, hourly_total])
def test_mean_rounds_half_away_from_zero_and_sum_overflow_is_null(spark, add_up):
    rows = [
        ("up", 0.01),
        ("up", 0.02),
        ("down", -0.01),
        ("down", -0.02),
        ("none", None),
    ]
    df = table(
        spark, {"key": "string", "value": "decimal(6,2)"}, rows + [("big", 9999)] * 2
    )
    summary_df = df.groupBy("key").agg(
        mean("value", "decimal(6,2)"), add_up("value", "decimal(6,2)")
    )
    assert sorted(collect_rows(summary_df)) == [
        ("big", 9999, None),
        ("down", Decimal("-0.02"), Decimal("-0.03")),
        ("none", None, None),
        ("up", Decimal("0.02"), Decimal("0.03")),
    ]


def test_hourly_totals_are_exact_beyond_int64_range(spark):
    value, count = Decimal("99999999999.999"), 200_000
    df = spark.range(count).selectExpr(f"{value} AS gain", f"-{value} AS loss")
    totals_df = df.agg(*[hourly_total(name, "decimal(28,3)") for name in df.columns])
    assert count * value * 1000 > 2**63
    assert collect_rows(totals_df) == [(count * value, -count * value)]
