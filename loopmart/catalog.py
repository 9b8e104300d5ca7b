"""Registry of the warehouse's reports, audits and analyses, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from loopmart.models import flow_index, profile_clusters
from loopmart.quality import (
    batches,
    detectors,
    fact_audits,
    load_checks,
    station_records,
)
from loopmart.quality.integrity import broken_rules
from loopmart.quality.rollup_check import find_rollup_faults
from loopmart.reports import dashboard, estimates, recurrence, special_days, trends
from loopmart.reports.views import VIEWS, bottlenecks
from loopmart.traffic import (
    congestion,
    conservation,
    corridors,
    network,
    speeds,
    volumes,
)
from loopmart.warehouse.star import Star

Report = Callable[[Star], DataFrame]

_day_vs_night = VIEWS["day_vs_night"]
_holiday_vs_normal = VIEWS["holiday_vs_normal"]


def _bottlenecks(star: Star) -> DataFrame:
    return bottlenecks(star.daily, star.stations, star.districts, star.attributes)


def _links(star: Star) -> DataFrame:
    return network.build_downstream_links(star.inventory)


def _travel_times(star: Star) -> DataFrame:
    return corridors.compute_travel_times(star.readings, star.warehouse.delay_model)


_DELAY_REPORTS: dict[str, Report] = {
    "top_bottlenecks": lambda s: dashboard.top_bottlenecks(_bottlenecks(s)),
    "delay_by_day_of_month": lambda s: dashboard.delay_by_day_of_month(
        _day_vs_night(s)
    ),
    "weekday_heatmap": lambda s: dashboard.weekday_heatmap(_day_vs_night(s)),
    "weekend_split": lambda s: dashboard.weekend_split(_day_vs_night(s)),
    "freeway_hour_heatmap": lambda s: dashboard.freeway_hour_heatmap(
        s.facts, s.districts
    ),
    "district_hours": lambda s: dashboard.district_hours(s.facts),
    "delay_map_grid": lambda s: dashboard.delay_map_grid(s.daily, s.inventory),
    "delay_subtotals": lambda s: dashboard.delay_subtotals(s.daily, s.districts),
    "yearly_delay": lambda s: trends.yearly_delay(s.facts),
    "station_recovery": lambda s: trends.station_recovery(s.daily),
    "rolling_delay_trend": lambda s: trends.rolling_delay_trend(s.daily),
    "delay_concentration": lambda s: trends.delay_concentration(s.facts),
    "recurring_delay_split": lambda s: recurrence.split_recurring_delay(
        s.facts, s.holidays
    ),
    "holiday_weekday_baseline": lambda s: special_days.weekday_baseline(
        _holiday_vs_normal(s)
    ),
    "delay_outlier_days": lambda s: special_days.delay_outlier_days(
        _holiday_vs_normal(s)
    ),
    "approx_delay_percentiles": lambda s: estimates.delay_percentiles(s.facts),
    "fact_sample": lambda s: estimates.sample_facts(s.facts),
}

_AUDITS: dict[str, Report] = {
    "warehouse_integrity": broken_rules,
    "load_check_by_year": lambda s: load_checks.count_rows_by_year(
        raw_rows=s.raw, staged_rows=s.readings, hourly_rows=s.facts, daily_rows=s.daily
    ),
    "table_counts": load_checks.fact_and_rollup_totals,
    "rollup_faults": lambda s: find_rollup_faults(s.facts, s.daily),
    "district_day_totals": lambda s: load_checks.compute_district_day_totals(s.facts),
    "district_summary_preview": lambda s: load_checks.preview_district_summary(
        VIEWS["district_summary"](s)
    ),
    "station_totals": load_checks.station_totals,
    "rejected_lines": lambda s: s.warehouse.quarantine.read(),
    "batch_change_report": lambda s: batches.count_batch_changes(s.raw),
    "daily_restatement_feed": lambda s: batches.compute_restatements(
        s.raw, s.warehouse.delay_model
    ),
    "unapplied_corrections": lambda s: fact_audits.unapplied_corrections(
        s.facts, s.readings, s.warehouse.delay_model
    ),
    "double_counted_hours": lambda s: fact_audits.find_double_counted_hours(s.facts),
    "closed_version_impact": lambda s: fact_audits.compute_closed_version_impact(
        s.daily, s.stations, s.districts
    ),
    "imputed_delay": lambda s: fact_audits.compute_imputed_delay(s.facts),
    "station_version_audit": lambda s: station_records.audit_station_versions(
        s.stations
    ),
    "station_periods": lambda s: station_records.derive_reported_periods(s.readings),
    "metadata_history": lambda s: station_records.build_inventory_history(s.editions),
    "metadata_conflicts": lambda s: station_records.check_inventory_conflicts(
        s.warehouse.profiles.read(), s.inventory
    ),
    "reading_gaps": lambda s: detectors.find_reading_gaps(s.readings),
    "detector_health": lambda s: detectors.diagnose_detector_health(s.readings),
    "speed_gap_fill": lambda s: detectors.fill_speed_gaps(s.readings),
}

_TRAFFIC_ANALYSES: dict[str, Report] = {
    "downstream_links": _links,
    "ramp_flow_by_mainline": lambda s: network.aggregate_ramp_flow_by_mainline(
        s.raw, network.match_ramps_to_mainline(s.inventory)
    ),
    "flow_conservation": lambda s: conservation.compute_flow_balance(
        s.readings, s.inventory
    ),
    "lane_flow_as_of": lambda s: volumes.peak_flow_per_lane(s.readings, s.editions),
    "annual_daily_traffic": lambda s: volumes.annual_daily_traffic(s.readings),
    "corridor_travel_time": _travel_times,
    "travel_time_reliability": lambda s: corridors.compute_travel_time_reliability(
        _travel_times(s), s.holidays
    ),
    "carpool_lane_advantage": lambda s: corridors.compute_carpool_time_savings(
        s.readings, s.warehouse.delay_model
    ),
    "congestion_episodes": lambda s: congestion.find_congestion_episodes(
        s.restated_facts
    ),
    "active_bottlenecks": lambda s: congestion.find_active_bottlenecks(
        s.restated_facts, _links(s)
    ),
    "queue_delay_attribution": lambda s: congestion.attribute_queue_delay(
        s.restated_facts, _links(s)
    ),
    "congestion_regions": lambda s: congestion.find_congestion_regions(
        s.restated_facts, _links(s)
    ),
    "bottleneck_hotspots": lambda s: congestion.find_hotspots(_bottlenecks(s)),
    "calibrated_free_flow_delay": lambda s: speeds.calibrated_delay(s.readings),
    "speed_anomalies": lambda s: speeds.detect_speed_anomalies(s.readings),
    "speed_occupancy_fit": lambda s: speeds.fit_speed_occupancy_regression(s.readings),
    "station_profile_clusters": lambda s: profile_clusters.cluster_stations(s.readings),
    "coverage_adjusted_flow_index": lambda s: flow_index.flow_index(s.readings),
}

REPORTS: dict[str, Report] = VIEWS | _DELAY_REPORTS | _AUDITS | _TRAFFIC_ANALYSES
