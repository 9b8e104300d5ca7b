"""Parse the per-lane fields that follow the station-level fields on an hourly line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopmart.schemas import MEASURES
from loopmart.sources.fields import NumericField
from loopmart.sources.layouts import HOURLY_LAYOUT
from loopmart.sources.lines import NULL_TOKENS, clean_line_text, split_fields

# The fields of one lane, in file order.
LANE_FIELDS = (
    NumericField("lane_flow_veh", MEASURES["total_flow_veh"]),
    NumericField("lane_occupancy", MEASURES["avg_occupancy"]),
    NumericField("lane_speed_mph", MEASURES["avg_speed_mph"]),
)


def parse_lane_readings(lines: DataFrame) -> DataFrame:
    """Explode each ``line_text`` into one row per lane, numbered from 1.

    Lanes with only null values are dropped, since files pad their lines with empty lanes. An
    unparseable field becomes null without affecting the lane's other values.
    """
    line = clean_line_text()
    lane_offset = len(HOURLY_LAYOUT.fields)
    fields_per_lane = len(LANE_FIELDS)
    cells = F.when(
        line.contains('"'), split_fields(line, HOURLY_LAYOUT.delimiter)
    ).otherwise(F.split(line, HOURLY_LAYOUT.delimiter))
    lane_starts = F.sequence(
        F.lit(lane_offset), F.size("_cells") - 1, F.lit(fields_per_lane)
    )
    lanes = F.transform(
        lane_starts, lambda start: F.slice("_cells", start + 1, fields_per_lane)
    )

    def parse_field(index: int, field: NumericField) -> Column:
        cell = F.get("_lane", index)
        return F.when(~cell.isin(*NULL_TOKENS), field.value(field.tidied(cell)))

    return (
        lines.withColumn("_cells", cells)
        .select(
            "*",
            F.posexplode(F.when(F.size("_cells") > lane_offset, lanes)).alias(
                "_index", "_lane"
            ),
        )
        .withColumn("lane_no", F.col("_index") + 1)
        .withColumns(
            {
                field.name: parse_field(index, field)
                for index, field in enumerate(LANE_FIELDS)
            }
        )
        .dropna(how="all", subset=[field.name for field in LANE_FIELDS])
        .drop("line_text", "_cells", "_index", "_lane")
    )
