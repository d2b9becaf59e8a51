"""Date and time arithmetic on `timestamp_ntz` columns. Results are independent of the session time zone."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from sievelab.functions.expressions import ColumnOrName, as_column, literal_array
from sievelab.functions.numeric import null_to_false

SECONDS_PER_UNIT = {"second": 1, "minute": 60, "hour": 3_600, "day": 86_400}
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTHS = tuple(
    "January February March April May June July August September October November December".split()
)


def calendar_features(timestamp: ColumnOrName) -> dict[str, Column]:
    """Extract `date`, `hour_of_day`, `second_of_day`, and English `weekday_name` and `month_name` from a timestamp."""
    date = as_column(timestamp).cast("date")
    return {
        "date": date,
        "hour_of_day": F.hour(timestamp),
        "second_of_day": duration(day_start(timestamp), timestamp),
        "weekday_name": F.date_format(date, "EEEE"),
        "month_name": F.date_format(date, "MMMM"),
    }


def day_start(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date").cast("timestamp_ntz")


def hour_start(timestamp: ColumnOrName) -> Column:
    return day_start(timestamp) + F.make_dt_interval(hours=F.hour(timestamp))


def shift_minutes(timestamp: ColumnOrName, minutes: int) -> Column:
    return as_column(timestamp) + F.make_dt_interval(mins=F.lit(minutes))


def exact_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end` as a decimal, which can be summed without rounding error."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def duration(start: ColumnOrName, end: ColumnOrName, unit: str = "second") -> Column:
    """Return the time from `start` to `end` in fractional seconds, minutes, hours or days."""
    return exact_seconds(start, end).cast("double") / SECONDS_PER_UNIT[unit]


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert Unix epoch seconds to a `timestamp_ntz` in UTC."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.make_dt_interval(
        secs=as_column(seconds)
    )


def to_local_time(utc_time: ColumnOrName, timezone: str) -> Column:
    """Convert a UTC timestamp to local time in `timezone`, accounting for daylight saving."""
    return F.convert_timezone(F.lit("UTC"), F.lit(timezone), utc_time)


def after_hours(local_time: ColumnOrName, closing_hours: Mapping[str, float]) -> Column:
    """Check whether a local timestamp is strictly after the closing hour for its weekday; false if it is null."""
    closing_seconds = literal_array(
        float(closing_hours[day] * SECONDS_PER_UNIT["hour"]) for day in WEEKDAYS
    )
    weekday = F.weekday(as_column(local_time).cast("date"))
    return null_to_false(
        duration(day_start(local_time), local_time) > closing_seconds[weekday]
    )
