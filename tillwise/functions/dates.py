"""Invoice date helpers. All timestamps are TIMESTAMP_NTZ, so the session time zone is ignored."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    expr,
    floor,
    last_day,
    lit,
    replace,
    substring_index,
    when,
)

# month/day/yy hour:minute. Years 00-68 map to 20xx and 69-99 to 19xx.
INVOICE_DATE_PATTERN = r"\A[0-9][0-9]?/[0-9][0-9]?/[0-9][0-9] [0-9][0-9]?:[0-9][0-9]?\z"
TWO_DIGIT_YEAR_PIVOT = "69"

SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal with the same wall-clock time as ``timestamp``."""
    return expr(f"TIMESTAMP_NTZ '{timestamp:%Y-%m-%d %H:%M:%S.%f}'")


def parse_invoice_date(text: Column) -> Column:
    """Parse ``text`` as a timestamp, or return null if it is malformed or not a valid time."""
    date_part = substring_index(text, " ", 1)
    time_part = substring_index(text, " ", -1)
    year = substring_index(date_part, "/", -1)
    century = when(year < TWO_DIGIT_YEAR_PIVOT, "20").otherwise("19")
    month_and_day = replace(substring_index(date_part, "/", 2), lit("/"), lit("-"))
    iso = concat(
        century, year, lit("-"), month_and_day, lit(" "), time_part, lit(":00")
    )
    return when(text.rlike(INVOICE_DATE_PATTERN), iso).try_cast("timestamp_ntz")


def recency_days(timestamp: Column, as_of: Column) -> Column:
    """Count whole 24-hour periods (not calendar days) from ``timestamp`` to ``as_of``, plus one."""
    seconds = (as_of - timestamp).cast("decimal(18,6)").cast("double")
    return floor(seconds / SECONDS_PER_DAY) + 1


def ceil_to_month(timestamp: Column) -> Column:
    """Return the first day of the earliest month that starts at or after ``timestamp``."""
    just_before = timestamp - expr("INTERVAL 1 MICROSECOND")
    return date_add(last_day(just_before.cast("date")), 1)
