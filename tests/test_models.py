"""Tests that models beat naive baselines on holdout data and have no target leakage."""

from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from loopmart.models import congestion_risk, speed_forecast
from loopmart.models.flow_index import flow_index
from loopmart.models.missing_speed import estimate_speeds
from loopmart.queries import models
from loopmart.queries.duckdb_sql import build_sql
from loopmart.queries.inputs import InputTables
from loopmart.queries.models import HOLDOUT_CUTOFF_DATE
from tests.builders import raw_readings
from tests.compare import assert_matches_sql, assert_same_rows, connect, collect_rows

READINGS = f"({build_sql('counted_readings')})"
MAINLINE = f"(SELECT * FROM {READINGS} WHERE lane_type = 'ML' AND avg_speed_mph > 0)"
COUNTED = f"""(SELECT *, sample_date < '{HOLDOUT_CUTOFF_DATE}' AND avg_speed_mph > 0 AS is_training
               FROM {READINGS}
               WHERE lane_type = 'ML' AND total_flow_veh > 0 AND avg_occupancy > 0)"""


def columns(df, *names):
    return np.array(collect_rows(df.select(*names)), dtype=float).T


def query_scalar(data_dir, sql):
    return connect(data_dir).sql(sql).fetchall()[0][0]


def with_perturbed_speeds(df, since):
    condition = f"sample_datetime >= TIMESTAMP_NTZ '{since}' AND avg_speed_mph > 0"
    return df.withColumn(
        "avg_speed_mph", F.expr(f"IF({condition}, 7.00, avg_speed_mph)")
    )


@pytest.fixture(scope="module")
def readings(spark, awkward_tables):
    """Return deduplicated readings in which one station has no data before the holdout cutoff."""
    staging_df = InputTables(spark, awkward_tables).one_load.staging
    return staging_df.filter(
        f"station_id <> 1 OR sample_datetime >= TIMESTAMP_NTZ '{HOLDOUT_CUTOFF_DATE}'"
    )


def test_speed_forecast_beats_persistence_baseline(spark, sample_tables):
    scored_df = models.speed_forecast(spark, sample_tables)
    assert_matches_sql(
        scored_df.drop("predicted_speed_mph"),
        connect(sample_tables),
        f"""SELECT a.station_id, a.sample_datetime, a.avg_speed_mph AS actual_speed_mph,
                   b.avg_speed_mph AS previous_speed_mph
            FROM {MAINLINE} a JOIN {MAINLINE} b
              ON a.station_id = b.station_id AND a.sample_datetime = b.sample_datetime + to_hours(1)
            WHERE a.sample_date >= '{HOLDOUT_CUTOFF_DATE}'""",
    )
    actual, previous, predicted = columns(scored_df, *scored_df.columns[2:])
    assert np.linalg.norm(predicted - actual) <= 0.8 * np.linalg.norm(previous - actual)


def test_speed_forecast_ignores_current_and_future_speeds(readings, tmp_path):
    cutoff = datetime(2024, 3, 12, 8)
    forecasts = []
    for name, df in (
        ("true", readings),
        ("changed", with_perturbed_speeds(readings, cutoff)),
    ):
        speeds_df = speed_forecast.get_mainline_speeds(df)
        path = str(tmp_path / name)
        speed_forecast.train(speeds_df, HOLDOUT_CUTOFF_DATE, path)
        scored_df = speed_forecast.forecast(speeds_df, HOLDOUT_CUTOFF_DATE, path).drop(
            "actual_speed_mph"
        )
        forecasts.append([row for row in collect_rows(scored_df) if row[1] <= cutoff])
    assert_same_rows(*forecasts)
    assert 1 in {row[0] for row in forecasts[0]}
    assert all(0 < row[-1] < np.inf for row in forecasts[0])


def test_speed_forecast_falls_back_to_last_speed_without_history(spark, tmp_path):
    df = raw_readings(
        spark, [{"sample_datetime": f"2024-03-12 0{hour}:00"} for hour in (1, 2)]
    )
    speeds_df = speed_forecast.get_mainline_speeds(df)
    speed_forecast.train(speeds_df, HOLDOUT_CUTOFF_DATE, str(tmp_path))
    assert (
        speed_forecast.forecast(speeds_df, HOLDOUT_CUTOFF_DATE, str(tmp_path))
        .first()
        .predicted_speed_mph
        == 52
    )


def test_congestion_risk_beats_base_rate(spark, sample_tables):
    scored_df = models.congestion_risk_model(spark, sample_tables)
    labels_sql = f"""SELECT station_id, sample_datetime, avg_speed_mph < 35 AS is_congested
                   FROM {MAINLINE}"""
    assert_matches_sql(
        scored_df.drop("risk"),
        connect(sample_tables),
        f"{labels_sql} WHERE sample_date >= '{HOLDOUT_CUTOFF_DATE}'",
    )
    training_sql = f"{labels_sql} WHERE sample_date < '{HOLDOUT_CUTOFF_DATE}'"
    base_rate = query_scalar(
        sample_tables, f"SELECT avg(is_congested::INT) FROM ({training_sql})"
    )
    labels, risk = columns(scored_df, "is_congested", "risk")
    assert np.mean((risk - labels) ** 2) <= 0.6 * np.mean((base_rate - labels) ** 2)


def test_congestion_risk_ignores_held_out_speeds(readings, tmp_path):
    risks = []
    for df in (readings, with_perturbed_speeds(readings, HOLDOUT_CUTOFF_DATE)):
        labeled_df = congestion_risk.label_congestion(df)
        model = congestion_risk.train(labeled_df, HOLDOUT_CUTOFF_DATE, str(tmp_path))
        risks.append(
            collect_rows(
                congestion_risk.with_risk(labeled_df.drop("is_congested"), model)
            )
        )
    assert_same_rows(*risks)
    assert all(0 <= risk <= 1 for *_, risk in risks[0])


def test_estimated_speeds_beat_mean_baseline(spark, sample_tables):
    scored_df = models.missing_speed_model(spark, sample_tables)
    assert_matches_sql(
        scored_df.drop("estimated_speed_mph"),
        connect(sample_tables),
        f"""SELECT station_id, sample_datetime,
                   if(avg_speed_mph > 0, 'HELD_OUT', 'MISSING') AS role, avg_speed_mph
            FROM {COUNTED} WHERE is_training IS NOT TRUE""",
    )
    mean_speed_sql = f"SELECT avg(avg_speed_mph) FROM {COUNTED} WHERE is_training"
    baseline = query_scalar(sample_tables, mean_speed_sql)
    actual, estimate = columns(
        scored_df.filter("role = 'HELD_OUT'"), *scored_df.columns[3:]
    )
    assert np.abs(estimate - actual).mean() <= 0.6 * np.abs(baseline - actual).mean()


def test_estimated_speeds_ignore_held_out_speeds_and_stay_plausible(readings):
    original, perturbed = (
        collect_rows(estimate_speeds(df, HOLDOUT_CUTOFF_DATE).drop("avg_speed_mph"))
        for df in (readings, with_perturbed_speeds(readings, HOLDOUT_CUTOFF_DATE))
    )
    assert_same_rows(original, perturbed)
    assert all(0 < estimate <= 100 for *_, estimate in original)


def test_clusters_are_compact_and_assign_stations_to_nearest_centroid(
    spark, sample_tables
):
    hourly_means = connect(sample_tables).sql(
        f"""SELECT station_id, list(flow ORDER BY hour_sk)
            FROM (SELECT station_id, hour_sk, avg(total_flow_veh) AS flow FROM {READINGS}
                  WHERE isodow(sample_date) <= 5 AND total_flow_veh BETWEEN 0 AND 20000
                  GROUP BY ALL)
            GROUP BY ALL HAVING count(*) = 24 AND sum(flow) > 0 ORDER BY 1"""
    )
    expected_ids, flows = map(np.array, zip(*hourly_means.fetchall()))
    profiles = flows / flows.sum(axis=1, keepdims=True)

    result_df = models.station_profile_clusters(spark, sample_tables).orderBy(
        "station_id"
    )
    station_ids, am_share, pm_share, cluster, distance = columns(
        result_df, *result_df.columns
    )
    centroids = np.array([profiles[cluster == i].mean(axis=0) for i in range(4)])
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(station_ids) == list(expected_ids)
    assert am_share == pytest.approx(profiles[:, 6:9].sum(axis=1))
    assert pm_share == pytest.approx(profiles[:, 15:19].sum(axis=1))
    assert distance == pytest.approx(centroid_distances.min(axis=1))
    assert (distance**2).sum() <= 0.35 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_flow_index_reproduces_station_and_date_totals(spark, data_dir):
    station_days = connect(data_dir).sql(
        f"""SELECT station_id, sample_date, sum(total_flow_veh)::DOUBLE AS flow FROM {READINGS}
            GROUP BY ALL HAVING count(total_flow_veh) = 24 AND flow > 0"""
    )
    flows = defaultdict(dict)
    for station, day, flow in station_days.fetchall():
        flows[station][day] = flow
    rows = models.coverage_adjusted_flow_index(spark, data_dir).collect()
    index = {row.sample_date: row.flow_index for row in rows}
    factors = {
        station: sum(days.values()) / sum(map(index.get, days))
        for station, days in flows.items()
    }
    for day, station_count, flow, base_date, day_factor in rows:
        reporting = [station for station in flows if day in flows[station]]
        assert (station_count, index[base_date]) == (len(reporting), 1)
        assert float(flow) == pytest.approx(
            sum(flows[station][day] for station in reporting)
        )
        assert float(flow) == pytest.approx(
            day_factor * sum(map(factors.get, reporting)), rel=1e-9
        )


def test_flow_index_chains_days_within_each_connected_component(spark):
    start = date(2024, 1, 1)
    levels = [1 + day % 5 for day in range(16)]
    # Each station links two consecutive days. None links days 12 and 13, leaving two components.
    rows = [
        {
            "station_id": station,
            "sample_datetime": datetime(2024, 1, 1 + day, hour),
            "total_flow_veh": 3 ** (station % 4) * levels[day],
        }
        for station in (*range(12), 13, 14)
        for day in (station, station + 1)
        for hour in range(24)
    ]
    base_days = [0] * 13 + [13] * 3
    assert_same_rows(
        flow_index(raw_readings(spark, rows)).select(
            "sample_date", "base_date", "flow_index"
        ),
        [
            (
                start + timedelta(day),
                start + timedelta(base_day),
                levels[day] / levels[base_day],
            )
            for day, base_day in enumerate(base_days)
        ],
    )
