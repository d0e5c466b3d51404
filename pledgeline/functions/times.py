"""Wall-clock arithmetic that is independent of the session time zone.

`date_trunc` and `timestampdiff` convert TIMESTAMP_NTZ values through the session time zone, which shifts
times inside a daylight-saving gap. These expressions use the date and time fields instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"


def is_time_text(text: str) -> Column:
    """Check whether `text` is an H:M:S time with one or two digits per field, up to 23:59:59."""
    return F.expr(f"{text} RLIKE r'{TIME_PATTERN}'")


def combine_date_time(day: str, time_text: str) -> Column:
    """Combine a date and an H:M:S string into a TIMESTAMP_NTZ, or null if the string is malformed."""
    time_on_epoch_date = f"try_cast('1970-01-01 ' || {time_text} AS TIMESTAMP_NTZ)"
    return F.expr(
        f"CASE WHEN {time_text} RLIKE r'{TIME_PATTERN}' THEN {time_on_epoch_date} + make_dt_interval(unix_date({day})) END"
    )


def time_of_day(timestamp: str) -> Column:
    """Format a TIMESTAMP_NTZ as HH:MM:SS, dropping fractional seconds."""
    return F.expr(f"left(substring_index(CAST({timestamp} AS STRING), ' ', -1), 8)")


def truncate_to_hour(timestamp: str) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour."""
    return F.expr(
        f"CAST(date({timestamp}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp}))"
    )


def hour_boundaries(start: str, end: str) -> Column:
    """Return the signed count of hour boundaries crossed from `start` to `end`, e.g. 1 for 09:59 to 10:01."""
    return F.expr(f"{_epoch_hours_sql(end)} - {_epoch_hours_sql(start)}")


def minute_boundaries(start: str, end: str) -> Column:
    """Return the signed count of minute boundaries crossed from `start` to `end`."""
    return F.expr(
        f"({_epoch_hours_sql(end)} - {_epoch_hours_sql(start)}) * 60 + minute({end}) - minute({start})"
    )


def _epoch_hours_sql(timestamp: str) -> str:
    return f"(unix_date(date({timestamp})) * 24L + hour({timestamp}))"
