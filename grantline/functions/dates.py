"""Parsing of the publisher's free-text dates, and date and timestamp arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = "(?:19|20)[0-9]{2}"
_ISO_DATE_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"


def parse_iso_date(col_name: str) -> Column:
    """Parse a string column strictly as ``yyyy-MM-dd``, returning null unless it is a valid date in 1900-2099."""
    text = F.col(col_name)
    return F.when(text.rlike(rf"^{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_date_lenient(text: Column) -> Column:
    """Parse an ISO date with an optional ``T`` time suffix, or a ``dd/MM/yyyy`` date; return null if invalid."""
    iso_text = F.when(
        text.rlike(rf"^{_ISO_DATE_PATTERN}(?:T|\z)"), F.substring_index(text, "T", 1)
    ).when(
        text.rlike(rf"^[0-9]{{2}}/[0-9]{{2}}/{_YEAR_PATTERN}\z"),
        F.array_join(F.reverse(F.split(text, "/")), "-"),
    )
    return iso_text.try_cast("date")


def to_month_index(date: Column) -> Column:
    """Convert a date to a sequential month index, so month intervals become integer ranges."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for an index produced by ``to_month_index``."""
    return F.add_months(F.lit("2000-01-01").cast("date"), month_index - 2000 * 12)


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds between two ``timestamp_ntz`` values, independent of the session time zone."""
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("bigint")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to the UTC ``timestamp_ntz`` stored in the tables, independent of the session time zone."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
