"""The job calendar and strict parsers for date and timestamp strings.

Each parser returns null unless the input matches its format exactly and is a valid date or timestamp.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MAX_EPOCH_SECONDS = 253_402_300_799

_YEAR_PATTERN = r"(?!0000)\d{4}"


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range used to align time series."""

    start: date = date(2019, 3, 1)
    end: date = date(2023, 3, 1)

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the calendar ends on {self.end}, before its start on {self.start}"
            )

    @property
    def n_days(self) -> int:
        return (self.end - self.start).days + 1

    def start_of_last(self, n_days: int) -> date:
        """Return the start date of the calendar's last `n_days` days."""
        return self.end - timedelta(days=n_days - 1)

    def contains(self, column: str = "obs_date") -> Column:
        """Return whether a date is within the calendar range, or null for a null date."""
        return F.expr(f"{column} BETWEEN DATE '{self.start}' AND DATE '{self.end}'")

    def day_number(self, column: str = "obs_date") -> Column:
        """Return the zero-based index of a date in the calendar."""
        return F.expr(f"datediff({column}, DATE '{self.start}')")


DEFAULT_CALENDAR = Calendar()


def to_epoch_seconds(timestamp: date) -> int:
    """Convert a timestamp or date to epoch seconds. Naive timestamps are treated as UTC, and dates as midnight UTC."""
    if not isinstance(timestamp, datetime):
        timestamp = datetime.combine(timestamp, time.min)
    return int(timestamp.replace(tzinfo=timestamp.tzinfo or UTC).timestamp())


def parse_timestamp(column: str) -> Column:
    """Parse a timestamp like `2019-03-01 10:15:00`."""
    text = F.col(column)
    return F.when(
        text.rlike(rf"^{_YEAR_PATTERN}-\d\d-\d\d \d\d:\d\d:\d\d\z"),
        text.try_cast("timestamp"),
    )


def parse_compact_timestamp(column: str) -> Column:
    """Parse a timestamp like `20190301T101500Z`."""
    parsed = F.try_to_timestamp(column, F.lit("yyyyMMdd'T'HHmmss'Z'"))
    return F.when(F.col(column).rlike(rf"^{_YEAR_PATTERN}\d{{4}}T\d{{6}}Z\z"), parsed)


def parse_date(column: str) -> Column:
    """Parse a date like `2019-03-01`."""
    text = F.col(column)
    return F.when(text.rlike(rf"^{_YEAR_PATTERN}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_us_date(column: str) -> Column:
    """Parse a month-first date like `03/01/2019` or `3/1/2019`."""
    year_first = f"substring_index({column}, '/', -1) || '-' || replace(substring_index({column}, '/', 2), '/', '-')"
    return F.when(
        F.col(column).rlike(rf"^\d\d?/\d\d?/{_YEAR_PATTERN}\z"),
        F.expr(f"try_cast({year_first} AS date)"),
    )


def parse_epoch(column: str) -> Column:
    """Parse epoch seconds within the years 1970 to 9999, which rules out values sent in milliseconds."""
    seconds = F.col(column).try_cast("double")
    return F.timestamp_seconds(
        F.floor(F.when(seconds.between(0, MAX_EPOCH_SECONDS), seconds))
    )
