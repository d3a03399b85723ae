"""Date and timestamp arithmetic that is independent of the session time zone.

Registry timestamps have no time zone. Spark's ``timestampdiff``, ``date_trunc`` and ``date_format``
first convert a timestamp to the session time zone, which shifts it around daylight-saving
transitions. These helpers avoid that conversion, so results are the same in every session.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    floor,
    get,
    hour,
    lit,
    minute,
    to_date,
    trunc,
    weekday,
    year,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def calendar_year(timestamp: Column | str) -> Column:
    """Return the year as a 64-bit integer, the type of every ``year`` column."""
    return year(timestamp).cast("long")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(timestamp), "month")


def weekday_name(timestamp: Column | str) -> Column:
    """Return the full English name of the weekday."""
    return get(lit(list(WEEKDAYS)), weekday(timestamp))


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def midnights_crossed(start: str, end: str) -> Column:
    """Count day boundaries from ``start`` to ``end``; negative if they are reversed."""
    return datediff(end, start).cast("long")


def hours_crossed(start: str, end: str) -> Column:
    """Count hour boundaries from ``start`` to ``end``: 09:59 to 10:00 counts as one."""
    return midnights_crossed(start, end) * 24 + hour(end) - hour(start)


def minutes_crossed(start: str, end: str) -> Column:
    """Count minute boundaries from ``start`` to ``end``: 09:59:59 to 10:00:00 counts as one."""
    return hours_crossed(start, end) * 60 + minute(end) - minute(start)


def seconds_between(start: str, end: str) -> Column:
    """Return elapsed seconds as an exact decimal, so that sums do not depend on row order."""
    return (col(end) - col(start)).cast("decimal(20,6)")


def seconds_since_epoch(timestamp_col: str) -> Column:
    """Return wall-clock seconds since 1970-01-01 as an exact decimal."""
    return (col(timestamp_col) - midnight(date(1970, 1, 1))).cast("decimal(20,6)")


def whole_minutes_between(start: str, end: str) -> Column:
    """Return elapsed minutes, rounded down."""
    return floor(seconds_between(start, end) / 60).cast("long")


def try_parse_date_sql(column: str) -> str:
    """Return the :func:`try_parse_date` expression as SQL, for use in view definitions."""
    date_pattern = r"^(?!0000)[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}\z"
    cast_sql = f"try_cast(replace({column}, '/', '-') AS DATE)"
    return f"CASE WHEN {column} RLIKE r'{date_pattern}' THEN {cast_sql} END"


def try_parse_date(column: str) -> Column:
    """Parse strings such as ``2020-01-05`` or ``2020/1/5``, returning null for invalid dates."""
    return expr(try_parse_date_sql(column))
