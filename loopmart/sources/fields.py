"""Field types of landed files and the rules for parsing them into typed values.

Text is normalized ("tidy") if Spark's built-in cast interprets it as the file format specifies.
Nearly all input already is. The rest is normalized first, because Spark's casts also accept
exponents and partial dates, and reject an integer written as ``12.0``.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r" *[+-]?(?:\d++\.?\d*+|\.\d++) *"
_TIMESTAMP_PATTERN = r"\d\d/\d\d/(?!0000)\d{4} \d\d:\d\d:[0-5]\d"

# Sentinel for a number or timestamp that does not match the expected format.
_UNPARSEABLE_MARKER = "?"


@dataclass(frozen=True)
class Field(ABC):
    """A positional field in a delimited line."""

    name: str
    required: bool = field(default=False, kw_only=True)

    @abstractmethod
    def tidy_pattern(self, delimiter: str) -> str:
        """Return a regular expression that matches only normalized text."""

    @abstractmethod
    def tidied(self, text: Column) -> Column:
        """Normalize unquoted, non-null text for casting."""

    @abstractmethod
    def value(self, normalized_text: Column) -> Column:
        """Return the typed value, or null if the text is missing or invalid."""

    @abstractmethod
    def fault(self, normalized_text: Column) -> Column:
        """Return the error code for text that is present but failed to parse."""


@dataclass(frozen=True)
class TextField(Field):
    """A string field that preserves case and whitespace."""

    max_characters: int

    def tidy_pattern(self, delimiter: str) -> str:
        return f'(?!NULL|null)[^"{delimiter}]*+'

    def tidied(self, text: Column) -> Column:
        return text

    def value(self, normalized_text: Column) -> Column:
        return F.when(F.length(normalized_text) <= self.max_characters, normalized_text)

    def fault(self, normalized_text: Column) -> Column:
        return F.lit("TOO_LONG")


@dataclass(frozen=True)
class TimestampField(Field):
    """A wall-clock timestamp in the exact format MM/dd/yyyy HH:mm:ss."""

    def tidy_pattern(self, delimiter: str) -> str:
        return _TIMESTAMP_PATTERN

    def tidied(self, text: Column) -> Column:
        return F.when(is_full_match(text, _TIMESTAMP_PATTERN), text).otherwise(
            _UNPARSEABLE_MARKER
        )

    def value(self, normalized_text: Column) -> Column:
        # Cast from an ISO string, since parsing with a format would apply the session time zone.
        month, day, year, time = (
            F.substring(normalized_text, start, length)
            for start, length in ((1, 2), (4, 2), (7, 4), (11, 9))
        )
        return F.concat(F.concat_ws("-", year, month, day), time).try_cast(
            "timestamp_ntz"
        )

    def fault(self, normalized_text: Column) -> Column:
        return F.lit("BAD_TIME")


@dataclass(frozen=True)
class NumericField(Field):
    """A plain decimal, optionally signed or padded, rounded half away from zero to its SQL type."""

    sql_type: str

    def tidy_pattern(self, delimiter: str) -> str:
        return r"\d*+" if self._is_integer else r"(?:-?\d++)?+(?:\.\d++)?+"

    def tidied(self, text: Column) -> Column:
        number = text
        if self._is_integer:
            number = F.coalesce(text.try_cast("decimal(38,0)").cast("string"), text)
        return F.when(is_full_match(text, _NUMBER_PATTERN), number).otherwise(
            _UNPARSEABLE_MARKER
        )

    def value(self, normalized_text: Column) -> Column:
        return normalized_text.try_cast(self.sql_type)

    def fault(self, normalized_text: Column) -> Column:
        return F.when(normalized_text == _UNPARSEABLE_MARKER, "BAD_NUMBER").otherwise(
            "OVERFLOW"
        )

    @property
    def _is_integer(self) -> bool:
        return not self.sql_type.startswith("decimal")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A{pattern}\z")
