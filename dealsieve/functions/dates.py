"""UTC date and week expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, unix_seconds

from dealsieve.functions.numeric import ColumnOrName

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date, "week")


def utc_week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday that starts the UTC week of a timestamp."""
    return week_start(utc_date(timestamp))
