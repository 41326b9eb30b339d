"""Arithmetic on ``YYYYT`` terms, where T is 1 (autumn of the previous year), 2 or 3 (summer)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat

from milepost.functions.text import fully_matches, recode


def is_valid_term(text: Column) -> Column:
    """Check that the text is a term whose previous and next years both have four digits."""
    return fully_matches(text, r"\d{4}[123]") & text.between("10011", "99983")


def season(term: Column) -> Column:
    """Return the term's last digit as an integer."""
    return term.substr(5, 1).try_cast("int")


def _year(term: Column) -> Column:
    return term.substr(1, 4).try_cast("int")


def next_term(term: Column) -> Column:
    """Return the next term: 20162 is followed by 20163, and 20163 by 20171."""
    year = _year(term) + (season(term) == 3).cast("int")
    return concat(year.cast("string"), (season(term) % 3 + 1).cast("string"))


def state_code(term: Column) -> Column:
    """Return the state's term code: a season offset plus the term's two-digit calendar year."""
    calendar_year = _year(term) - (season(term) == 1).cast("int")
    return recode(season(term), {1: 200, 2: 300, 3: 100}) + calendar_year % 100


def min_term(column: str) -> Column:
    """Return the earliest calendar term in a group. Casting to int avoids a sort aggregation."""
    return F.min(col(column).cast("int")).cast("string")


def latest(column: str) -> Column:
    """Return the latest calendar term in a group."""
    return F.max(col(column).cast("int")).cast("string")
