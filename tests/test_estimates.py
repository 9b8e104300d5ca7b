"""Check approximate reports against exact results, within their stated error bounds."""

import math
import statistics

from loopmart.queries import reports
from loopmart.queries.duckdb_sql import build_sql
from tests.compare import connect, collect_rows

FACTS = f"({build_sql('hourly_facts')})"


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = connect(data_dir).sql(
        f"""SELECT district_sk, posted_date_sk // 10000, peak_period,
                   list_sort(list(delay_min_per_veh::DOUBLE))
            FROM {FACTS} JOIN ({build_sql("day_hours")}) USING (hour_sk)
            WHERE delay_min_per_veh IS NOT NULL GROUP BY ALL"""
    )
    exact = {row[:3]: row[3] for row in groups.fetchall()}
    for row in collect_rows(reports.approx_delay_percentiles(spark, data_dir)):
        values, (n, *estimates) = exact.pop(row[:3]), row[3:]
        assert n == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.005) * n))
            max_rank = min(n, math.ceil((quantile + 0.005) * n))
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
    assert not exact


def test_merged_sketch_distinct_counts_are_within_five_percent(spark, data_dir):
    counts = connect(data_dir).sql(
        """SELECT ['DISTRICT_YEAR', 'YEAR', NULL, 'ALL'][grouping(y, d) + 1], y, d, count(*),
                  count(DISTINCT station_id), count(DISTINCT (station_id, sample_datetime))
           FROM (SELECT *, year(sample_datetime) y, coalesce(district, 0) d FROM raw_readings)
           GROUP BY ROLLUP (y, d)"""
    )
    exact = {row[:3]: row[3:] for row in counts.fetchall()}
    for row in collect_rows(reports.approx_station_coverage(spark, data_dir)):
        row_count, *distinct_counts = exact.pop(row[:3])
        assert row[3] == row_count
        assert all(
            abs(estimate - n) <= max(2, 0.05 * n)
            for estimate, n in zip(row[4:], distinct_counts)
        )
    assert not exact


def test_stratified_sample_has_expected_size_and_estimates_mean_speed(spark, data_dir):
    strata = connect(data_dir).sql(
        f"""SELECT district_sk, posted_date_sk // 10000, list(avg_speed_mph::DOUBLE)
            FROM {FACTS} WHERE avg_speed_mph IS NOT NULL GROUP BY ALL"""
    )
    exact = {row[:2]: row[2] for row in strata.fetchall()}
    estimates_df = reports.sampled_fact_extract(spark, data_dir)
    for *stratum, n, sample_size, weight, estimate in collect_rows(estimates_df):
        speeds = exact.pop(tuple(stratum))
        assert (n, sample_size, weight) == (len(speeds), min(n, 500), n / sample_size)
        tolerance = (
            1e-9
            if sample_size == n
            else 6 * statistics.pstdev(speeds) / math.sqrt(sample_size)
        )
        assert abs(estimate - statistics.fmean(speeds)) <= tolerance
    assert not exact
