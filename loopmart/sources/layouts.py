"""Field layouts of the two landed file formats: hourly readings and station inventory."""

from dataclasses import dataclass

from loopmart.schemas import INVENTORY_VALUES, READING_VALUES, Schema
from loopmart.sources.fields import Field, NumericField, TextField, TimestampField

# Maximum length of each string column, in Unicode characters.
MAX_FIELD_LENGTHS = {
    "direction_of_travel": 2,
    "lane_type": 4,
    "state_pm": 20,
    "station_type": 4,
    "station_name": 200,
}


@dataclass(frozen=True)
class FileLayout:
    """A delimited text format whose leading fields are read by position."""

    kind: str
    """Name of the format and of its folder in the landing area."""
    delimiter: str
    header_lines: int
    fields: tuple[Field, ...]
    name_pattern: str
    """Regex for the file name of a regular export; captures the district and the year."""
    dated_by_name: bool = False
    """Whether ``meta_effective_date`` is derived from the file name."""

    @property
    def columns(self) -> list[str]:
        """The field names, in file order."""
        return [field.name for field in self.fields]


def _optional_fields(schema: Schema) -> list[Field]:
    return [
        (
            TextField(name, MAX_FIELD_LENGTHS[name])
            if sql_type == "string"
            else NumericField(name, sql_type)
        )
        for name, sql_type in schema.items()
    ]


_STATION_ID_FIELD = NumericField("station_id", "bigint", required=True)

HOURLY_LAYOUT = FileLayout(
    kind="hourly",
    delimiter=",",
    header_lines=0,
    fields=(
        TimestampField("sample_datetime", required=True),
        _STATION_ID_FIELD,
        *_optional_fields(READING_VALUES),
    ),
    name_pattern=r"d(\d{2})_text_station_hour_(\d{4})_[^/]*\.txt\.gz",
)

INVENTORY_LAYOUT = FileLayout(
    kind="meta",
    delimiter="\t",
    header_lines=1,
    fields=(_STATION_ID_FIELD, *_optional_fields(INVENTORY_VALUES)),
    name_pattern=r"d(\d{2})_text_meta_(\d{4})_[^/]*\.txt",
    dated_by_name=True,
)

LAYOUTS = (HOURLY_LAYOUT, INVENTORY_LAYOUT)
