"""Date and time helpers for `timestamp_ntz` columns. All results are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    convert_timezone,
    explode,
    lit,
    sequence,
    substring_index,
    translate,
    trunc,
)

GRAINS = ("day", "week", "month", "quarter", "year")


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a `timestamp_ntz` literal; `lit` would apply the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def period_start(column: str, grain: str) -> Column:
    """Truncate a timestamp to the first date of its period at the given grain. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(
            f"unknown grain {grain!r}; expected one of {', '.join(GRAINS)}"
        )
    day = col(column).cast("date")
    return day if grain == "day" else trunc(day, grain)


def start_of_day(column: str) -> Column:
    """Truncate a timestamp to midnight."""
    return period_start(column, "day").cast("timestamp_ntz")


def utc_to_local(column: str, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time in `time_zone`, accounting for daylight saving time."""
    return convert_timezone(lit("UTC"), lit(time_zone), column)


def format_compact_timestamp(column: str) -> Column:
    """Format a timestamp as yyyyMMddHHmmss. `date_format` would shift times in the session time zone's DST gaps."""
    return translate(substring_index(col(column).cast("string"), ".", 1), "-: ", "")


def each_day(start_date: date, end_date: date) -> Column:
    """Generate one row per date from `start_date` to `end_date`, inclusive."""
    if start_date > end_date:
        raise ValueError(
            f"the range starts on {start_date}, after its end on {end_date}"
        )
    return explode(sequence(lit(start_date), lit(end_date)))
