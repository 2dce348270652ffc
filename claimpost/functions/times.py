"""Column expressions for dates and timestamps without a time zone (TIMESTAMP_NTZ).

``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert through the session time zone,
which shifts local times around DST transitions. These expressions avoid that conversion.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)

_MIN_TIMESTAMP = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for other formats and invalid dates."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def is_invalid_date(text: Column) -> Column:
    """Check whether the text is non-null and rejected by ``parse_iso_date``."""
    return text.isNotNull() & parse_iso_date(text).isNull()


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the number of whole units from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.lit(unit))


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return elapsed(F.expr(_MIN_TIMESTAMP), timestamp, width)


def time_bucket_start(bucket: Column, width: timedelta) -> Column:
    """Return the start timestamp for a bucket index from ``time_bucket``."""
    return F.expr(_MIN_TIMESTAMP) + F.lit(width) * bucket


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return F.trunc(timestamp.cast("date"), "month")
