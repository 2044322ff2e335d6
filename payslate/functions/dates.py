"""Date and period expressions, independent of the session's time zone and parser policy."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel end date for open-ended assignments.
OPEN_END_DATE = date(2100, 12, 31)

_TIMESTAMP_PATTERN = r"\A *([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})(?: ([0-9]{1,2}):([0-5][0-9]):([0-5][0-9]))? *\z"


def parse_moment(text: Column, day_first: bool = True) -> Column:
    """Parse ``d/M/yyyy`` with an optional ``H:mm:ss`` as a timestamp without time zone, or null if invalid."""
    first_field, second_field, year, *time_fields = (
        F.coalesce(
            F.regexp_extract(text, _TIMESTAMP_PATTERN, group).try_cast("int"), F.lit(0)
        )
        for group in range(1, 7)
    )
    day, month = (
        (first_field, second_field) if day_first else (second_field, first_field)
    )
    return F.try_make_timestamp_ntz(year, month, day, *time_fields)


def truncate_to_month(day: Column | str) -> Column:
    """Return the first day of the calendar month containing ``day``."""
    return F.trunc(day, "month")


def months_apart(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def count_days_inclusive(start: Column | str, end: Column | str) -> Column:
    """Count the days in a date range, including both endpoints."""
    return F.datediff(end, start) + 1


def format_period(moment: Column, padded: bool = False) -> Column:
    """Format a period as month then year: March 2024 is ``32024``, or ``032024`` when ``padded``."""
    month = F.month(moment).cast("string")
    return F.concat(
        F.lpad(month, 2, "0") if padded else month, F.year(moment).cast("string")
    )
