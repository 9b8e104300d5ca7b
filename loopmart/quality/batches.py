"""Row reconciliation and change tracking for ingested batches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopmart.functions.aggregates import total
from loopmart.functions.calendar import in_calendar
from loopmart.functions.clock import sample_date
from loopmart.functions.measures import STANDARD_DELAY, DelayModel, Measures
from loopmart.operators.clustering import repartition_unless_skewed
from loopmart.operators.materialize import broadcast_if_small
from loopmart.schemas import READING_KEY, READING_VALUES, ROAD_KEY
from loopmart.warehouse.derived import SingleLoad
from loopmart.warehouse.staging import latest_readings_per_batch

_STATION_BATCH_KEY = ["station_id", "ingest_batch_id"]
_STATION_DAY_KEY = ["station_id", "sample_date"]
_METRIC_COLUMNS = ("hours", "flow", "delay")


def count_reading_outcomes(load: SingleLoad, districts_df: DataFrame) -> DataFrame:
    """Count each batch's raw rows by outcome: reported, or the reason they were dropped.

    Superseded rows are computed as raw minus staged totals. Ranking the duplicates of a reading
    instead would shuffle them all to one task.
    """
    aggregations = [
        F.count("*").alias("readings"),
        F.count("total_flow_veh").alias("flows"),
        F.sum("total_flow_veh").alias("flow"),
    ]
    outcome = (
        F.when(F.expr("freeway IS NULL OR direction_of_travel IS NULL"), "NO_FREEWAY")
        .when(F.isnull("road_is_known"), "UNKNOWN_FREEWAY")
        .when(F.isnull("district_sk"), "UNKNOWN_DISTRICT")
        .when(in_calendar("sample_datetime"), "REPORTED")
        .otherwise("OUTSIDE_CALENDAR")
    )
    staged_totals_df = (
        load.staging.join(
            load.roads.withColumn("road_is_known", F.lit(True)), list(ROAD_KEY), "left"
        )
        .join(districts_df, F.expr("coalesce(district, 0) = district_sk"), "left")
        .groupBy(*_STATION_BATCH_KEY, outcome.alias("fate"))
        .agg(*aggregations)
        .selectExpr(
            *_STATION_BATCH_KEY,
            """stack(2, fate, readings, flows, flow, 'SUPERSEDED', -readings, -flows, -flow)
               AS (fate, readings, flows, flow)""",
        )
    )
    raw_totals_df = load.raw.groupBy(
        *_STATION_BATCH_KEY, F.lit("SUPERSEDED").alias("fate")
    ).agg(*aggregations)
    flow_or_null = F.when(F.col("flows") > 0, F.col("flow"))
    return (
        staged_totals_df.unionByName(raw_totals_df)
        .groupBy(*_STATION_BATCH_KEY, "fate")
        .agg(*[F.sum(name).alias(name) for name in ("readings", "flows", "flow")])
        .filter("readings > 0")
        .groupBy("ingest_batch_id", "fate")
        .agg(
            F.sum("readings").alias("raw_rows"),
            F.count("*").alias("stations"),
            total(flow_or_null, "decimal(22,2)").alias("total_flow_veh"),
        )
    )


def count_batch_changes(raw_df: DataFrame) -> DataFrame:
    """Count each batch's rows by effect on staging: duplicate, inserted, corrected or unchanged.

    An inserted row is late-arriving if staging already held a later reading for its station.
    """
    prior_batches_window = (
        Window.partitionBy("station_id")
        .orderBy("ingest_batch_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks_df = broadcast_if_small(
        raw_df.groupBy(*_STATION_BATCH_KEY)
        .agg(F.max("sample_datetime").alias("newest"))
        .select(
            *_STATION_BATCH_KEY,
            F.max("newest").over(prior_batches_window).alias("newest_before"),
        )
    )
    daily_counts_df = (
        _deliveries(raw_df, {"reading": F.struct(*READING_VALUES)})
        .join(watermarks_df, _STATION_BATCH_KEY)
        .groupBy("ingest_batch_id", sample_date())
        .agg(
            F.expr("count(*) AS staged"),
            F.expr("count_if(is_new) AS inserted"),
            F.expr("count_if(reading <> replaced_reading) AS corrected"),
            F.expr("count_if(is_new AND sample_datetime < newest_before) AS late"),
        )
    )
    batch_sizes_df = raw_df.groupBy("ingest_batch_id").agg(
        F.count("*").alias("raw_rows")
    )
    return (
        daily_counts_df.join(batch_sizes_df, "ingest_batch_id")
        .groupBy("ingest_batch_id", "raw_rows")
        .agg(
            F.expr("raw_rows - sum(staged) AS repeated_rows"),
            F.expr("sum(inserted) AS inserted_rows"),
            F.expr("sum(corrected) AS corrected_rows"),
            F.expr("sum(staged - inserted - corrected) AS unchanged_rows"),
            F.expr("sum(late) AS late_rows"),
            F.expr("count_if(inserted + corrected > 0) AS dates_changed"),
        )
    )


def compute_restatements(
    raw_df: DataFrame, model: DelayModel = STANDARD_DELAY
) -> DataFrame:
    """Return each batch's changes to station-day hours, flow or delay, with old and new values.

    Unlike the facts, these totals reflect corrections. Each reading contributes a delta against the
    reading it replaces, which avoids re-aggregating staging for every batch.
    """
    value_exprs = {
        "flow": F.col("total_flow_veh"),
        "delay": Measures(model).delay_vehicle_hours(),
    }
    # A sum with no non-null inputs must be null, so track the non-null count alongside each sum.
    delta_exprs = {
        "hours": "count_if(is_new)",
        "flow": "coalesce(sum(flow), 0) - coalesce(sum(replaced_flow), 0)",
        "flows": "count(flow) - count(replaced_flow)",
        "delay": "coalesce(sum(delay), 0) - coalesce(sum(replaced_delay), 0)",
        "delays": "count(delay) - count(replaced_delay)",
    }
    cumulative_window = Window.partitionBy(*_STATION_DAY_KEY).orderBy("ingest_batch_id")
    totals_struct = F.expr("""struct(hours,
                  CAST(IF(flows > 0, flow, NULL) AS DECIMAL(22,2)) AS flow,
                  CAST(IF(delays > 0, delay, NULL) AS DECIMAL(24,3)) AS delay)""")
    return _to_change_records(
        _deliveries(raw_df, value_exprs)
        .withColumn("sample_date", sample_date())
        .groupBy("ingest_batch_id", *_STATION_DAY_KEY)
        .agg(*[F.expr(expr).alias(name) for name, expr in delta_exprs.items()])
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in delta_exprs}
        )
        .withColumn("new", totals_struct)
        .withColumn("old", F.lag("new").over(cumulative_window))
    )


def compute_daily_totals(
    readings_df: DataFrame, model: DelayModel = STANDARD_DELAY
) -> DataFrame:
    """Aggregate deduplicated readings into hours, flow and delay per station-day."""
    return readings_df.groupBy("station_id", sample_date().alias("sample_date")).agg(
        F.count("*").alias("hours"),
        total("total_flow_veh", "decimal(22,2)").alias("flow"),
        total(Measures(model).delay_vehicle_hours(), "decimal(24,3)").alias("delay"),
    )


def diff_daily_totals(
    old_totals_df: DataFrame, new_totals_df: DataFrame, batch_id: str
) -> DataFrame:
    """Return one batch's restatements by diffing ``compute_daily_totals`` before and after it."""
    before_df, after_df = (
        totals_df.select(*_STATION_DAY_KEY, F.struct(*_METRIC_COLUMNS).alias(state))
        for state, totals_df in (("old", old_totals_df), ("new", new_totals_df))
    )
    comparison_df = after_df.join(before_df, _STATION_DAY_KEY, "left")
    return _to_change_records(
        comparison_df.withColumn("ingest_batch_id", F.lit(batch_id))
    )


def _to_change_records(comparison_df: DataFrame) -> DataFrame:
    return comparison_df.filter("old IS DISTINCT FROM new").selectExpr(
        "ingest_batch_id",
        *_STATION_DAY_KEY,
        "IF(old IS NULL, 'INSERT', 'UPDATE') AS change_type",
        *[
            f"{state}.{name} AS {state}_{name}"
            for name in _METRIC_COLUMNS
            for state in ("old", "new")
        ],
    )


def _deliveries(raw_df: DataFrame, value_exprs: Mapping[str, Column]) -> DataFrame:
    """Return the readings each batch upserts into staging, with ``value_exprs`` added as columns.

    ``is_new`` flags inserts, and ``replaced_<column>`` holds the reading's previously staged value.
    """
    history_window = Window.partitionBy(*READING_KEY).orderBy("ingest_batch_id")
    previous_values = {
        f"replaced_{name}": F.lag(name).over(history_window) for name in value_exprs
    }
    return (
        latest_readings_per_batch(repartition_unless_skewed(raw_df, "station_id"))
        .withColumns(dict(value_exprs))
        .withColumns(
            {"is_new": F.row_number().over(history_window) == 1, **previous_values}
        )
    )
