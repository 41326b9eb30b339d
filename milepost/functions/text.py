"""Helpers for the space-padded strings stored by the student system."""

import string
from collections.abc import Collection, Mapping
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, rtrim, translate, when


def rtrim_string_columns(df: DataFrame) -> DataFrame:
    """Trim trailing spaces from every string column."""
    return df.selectExpr(
        *(
            f"rtrim({name}) AS {name}" if dtype == "string" else name
            for name, dtype in df.dtypes
        )
    )


def isin_padded(column: str, values: Collection[str]) -> Column:
    """Check whether an untrimmed column matches one of the values, ignoring trailing spaces.

    A predicate on trimmed text cannot be pushed down to Parquet or a database. The extra prefix
    predicate does not change the result, but it can be pushed down, which enables data skipping.
    """
    matches = rtrim(column).isin(*values)
    prefix = commonprefix(list(values))
    return col(column).startswith(prefix) & matches if prefix else matches


def ascii_upper(column: Column | str) -> Column:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    return translate(column, string.ascii_lowercase, string.ascii_uppercase)


def contains_letter(column: Column, letter: str) -> Column:
    """Check whether the text contains the letter, ignoring case. Null input returns null."""
    return column.contains(letter.upper()) | column.contains(letter.lower())


def fully_matches(column: Column, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike ``$``, this rejects a trailing newline."""
    return column.rlike(rf"\A(?:{pattern})\z")


def recode(
    column: Column, mapping: Mapping[object, object], default: object = None
) -> Column:
    """Map values using a small static lookup. Null and unmapped values get the default."""
    (first_value, replacement), *remaining = mapping.items()
    cases = when(column == first_value, replacement)
    for value, replacement in remaining:
        cases = cases.when(column == value, replacement)
    return cases.otherwise(default)
