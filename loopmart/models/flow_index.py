"""A daily traffic index that is robust to changes in the set of reporting stations.

A station-day's flow is modelled as a station factor times a date factor, fitted so that the model
reproduces every station's and every date's total (iterative proportional fitting). Only the date
factors, one per day, are collected to the driver. Each iteration derives station factors from them.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopmart.functions.aggregates import hourly_total, total
from loopmart.functions.clock import sample_date
from loopmart.functions.vectors import vector_literal, element_sum
from loopmart.operators.components import with_component
from loopmart.operators.materialize import checkpoint
from loopmart.sources.tables import literal_table

TOLERANCE = 1e-11
MAX_ITERATIONS = 2000
HISTORY_SIZE = 40

_DAY_SCHEMA = {
    "node": "int",
    "day": "int",
    "stations": "bigint",
    "total_flow_veh": "decimal(26,2)",
}


def flow_index(readings: DataFrame) -> DataFrame:
    """Compute each date's factor relative to the earliest date connected to it by shared stations.

    Only station-days with exactly 24 flow values and a positive total are included.
    """
    station_days = checkpoint(_get_complete_station_days(readings))
    days = sorted(
        station_days.groupBy("day")
        .agg(
            F.count("*").alias("stations"),
            total("flow", _DAY_SCHEMA["total_flow_veh"]).alias("flow"),
        )
        .collect()
    )
    spark = readings.sparkSession
    indexed_days = [(idx, *day) for idx, day in enumerate(days)]
    station_groups = checkpoint(
        _group_by_reporting_days(
            station_days, literal_table(spark, indexed_days, _DAY_SCHEMA)
        )
    )

    totals = np.array([float(day.flow) for day in days])
    initial_guess = np.log(totals / np.array([day.stations for day in days]))
    log_factors = _solve_fixed_point(
        lambda guess: np.log(totals / _fitted_totals(station_groups, guess)),
        initial_guess,
    )

    fitted_days = [
        (*day, log_factor) for day, log_factor in zip(indexed_days, log_factors)
    ]
    return _rebase_factors(
        literal_table(spark, fitted_days, _DAY_SCHEMA | {"log_factor": "double"}),
        station_groups,
    )


def _get_complete_station_days(readings: DataFrame) -> DataFrame:
    return (
        readings.groupBy("station_id", F.unix_date(sample_date()).alias("day"))
        .agg(
            F.count("total_flow_veh").alias("flows"),
            hourly_total("total_flow_veh", "decimal(20,2)").alias("flow"),
        )
        .filter("flows = 24 AND flow > 0")
    )


def _group_by_reporting_days(station_days: DataFrame, days: DataFrame) -> DataFrame:
    """Group stations by their set of reporting day indices and sum each group's flow.

    Stations with the same days can be fitted as one. Set size is bounded by the number of days.
    """
    return (
        station_days.join(days, "day")
        .groupBy("station_id")
        .agg(
            F.sort_array(F.collect_list("node")).alias("nodes"),
            F.sum("flow").alias("flow"),
        )
        .groupBy("nodes")
        .agg(F.sum("flow").cast("double").alias("flow"))
    )


def _rebase_factors(days: DataFrame, station_groups: DataFrame) -> DataFrame:
    """Normalize the factors in each connected component so that its earliest day has factor 1."""
    edges = station_groups.selectExpr(
        "nodes[0] AS src", "explode(nodes) AS dst"
    ).distinct()
    labeled_days = checkpoint(with_component(days, edges))
    bases = labeled_days.groupBy("component").agg(
        F.min(F.struct("day", "log_factor")).alias("base")
    )
    return labeled_days.join(bases, "component").selectExpr(
        "date_from_unix_date(day) AS sample_date",
        "stations",
        "total_flow_veh",
        "date_from_unix_date(base.day) AS base_date",
        "exp(log_factor - base.log_factor) AS flow_index",
    )


def _fitted_totals(station_groups: DataFrame, log_factors: np.ndarray) -> np.ndarray:
    """Compute daily totals by allocating each station's flow in proportion to its days' factors."""
    factors = np.exp(log_factors - log_factors.mean())
    factor_array = vector_literal(factors)
    day_factor_sum = element_sum(
        F.transform("nodes", lambda node: F.get(factor_array, node))
    )
    sums = (
        station_groups.withColumn("station_factor", F.col("flow") / day_factor_sum)
        .select(F.explode("nodes").alias("node"), "station_factor")
        .groupBy("node")
        .sum("station_factor")
    )
    return factors * np.array([factor_sum for _, factor_sum in sorted(sums.collect())])


def _solve_fixed_point(
    residual_fn: Callable[[np.ndarray], np.ndarray], initial_guess: np.ndarray
) -> np.ndarray:
    """Find a root of ``residual_fn``, assuming that iterating ``x + residual_fn(x)`` converges.

    Each evaluation runs a Spark job, and plain fixed-point iteration converges slowly when days
    share few stations. Anderson acceleration extrapolates from recent iterates instead, falling
    back to the plain step whenever extrapolation more than doubles the residual norm.
    """
    if not len(initial_guess):
        return initial_guess
    iterates = [initial_guess]
    residuals = [residual_fn(initial_guess)]
    for _ in range(MAX_ITERATIONS):
        if np.abs(residuals[-1]).max() < TOLERANCE:
            return iterates[-1]
        iterate_diffs = np.diff(iterates, axis=0).T
        residual_diffs = np.diff(residuals, axis=0).T
        coefficients = np.linalg.lstsq(residual_diffs, residuals[-1], rcond=None)[0]
        extrapolation = (iterate_diffs + residual_diffs) @ coefficients
        plain_iterate = iterates[-1] + residuals[-1]
        candidate = plain_iterate - extrapolation / max(
            1.0, np.abs(extrapolation).max()
        )
        residual = residual_fn(candidate)
        if len(iterates) > 1 and np.linalg.norm(residual) > 2 * np.linalg.norm(
            residuals[-1]
        ):
            iterates = iterates[-1:]
            residuals = residuals[-1:]
            continue
        iterates = [*iterates[-HISTORY_SIZE:], candidate]
        residuals = [*residuals[-HISTORY_SIZE:], residual]
    raise RuntimeError(f"the flow index did not converge in {MAX_ITERATIONS} passes")
