"""Date keys and calendar periods, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A report loaded more than this many days after its date counts as late.
LATE_AFTER_DAYS = 14

# A reporting gap longer than this many days starts a new theatrical run for the title.
RUN_GAP_DAYS = 28


def date_key(date: Column | str) -> Column:
    """Return the date as an integer key in yyyymmdd format."""
    return F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)


def week_start(date: Column | str) -> Column:
    """Truncate the date to the Monday of its week."""
    return F.trunc(date, "week")


def days_until(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring time of day."""
    return F.datediff(F.to_date(end), F.to_date(start))
