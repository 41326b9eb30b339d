"""Parsers for ``yyyymmdd`` dates, and UTC helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, floor, lit, unix_seconds

_FIRST_DAY, _LAST_DAY = 1753_01_01, 9999_12_31
_SECONDS_PER_DAY = 86_400


def date_from_text(column: str) -> Column:
    """Parse a padded ``yyyymmdd`` string column, returning null for invalid or pre-1753 dates.

    An eight-character string can only cast to an integer this large if it is all digits. That check
    is several times cheaper than a regex, and this runs on every row of the largest tables.
    """
    return expr(f"""
        CASE WHEN octet_length(rtrim({column})) = 8 AND try_cast({column} AS INT) >= {_FIRST_DAY}
        THEN try_cast(
            concat(substr({column}, 1, 4), '-', substr({column}, 5, 2), '-', substr({column}, 7, 2))
            AS DATE
        ) END
    """)


def date_from_number(column: str) -> Column:
    """Parse a ``yyyymmdd`` integer column, returning null for invalid or pre-1753 dates."""
    year = f"{column} DIV 10000"
    month = f"{column} DIV 100 % 100"
    day = f"{column} % 100"
    return expr(f"""
        CASE WHEN {column} < {_FIRST_DAY} OR {column} > {_LAST_DAY} THEN NULL
             WHEN {month} < 1 OR {month} > 12 OR {day} < 1 THEN NULL
             WHEN {day} <= 28 OR {day} <= day(last_day(make_date({year}, {month}, 1)))
             THEN make_date({year}, {month}, {day}) END
    """)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for the start of the given day in UTC."""
    return lit(datetime.combine(day, time(), UTC))
