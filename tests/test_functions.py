"""Tests for the date, term, text and score column expressions."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql.functions import col, lit, struct

from milepost.functions.dates import date_from_number, date_from_text, to_utc_date
from milepost.functions.scores import (
    band_containing,
    band_reached,
    representative_score,
)
from milepost.functions.terms import is_valid_term, next_term, state_code
from milepost.functions.text import ascii_upper, isin_padded

X = "x"


def evaluate(spark, expression, values, **extra_columns):
    """Map each input value to the expression's result. The shuffle forces code generation."""
    df = spark.createDataFrame(pa.table({X: list(values)})).repartition(2)
    return dict(df.withColumns(extra_columns).select(X, expression).collect())


def assert_maps(spark, expression, expected):
    assert evaluate(spark, expression, expected) == expected


def test_date_parsing_matches_gregorian_calendar(spark):
    def try_make_date(year, month, day):
        try:
            return date(year, month, day) if year >= 1753 else None
        except ValueError:
            return None

    expected = {
        year * 10_000 + month * 100 + day: try_make_date(year, month, day)
        for year in (1000, 1752, 1753, 1900, 2000, 2015, 2016, 9999, 10_000)
        for month in (*range(14), 99)
        for day in (*range(33), 99)
    }
    assert_maps(
        spark, date_from_number(X), {**expected, None: None, 0: None, -20160101: None}
    )
    assert_maps(
        spark, date_from_text(X), {str(number): day for number, day in expected.items()}
    )


def test_text_date_requires_eight_ascii_digits_with_optional_trailing_spaces(spark):
    malformed = [
        "",
        "2016091",
        " 2016091",
        " 20160901",
        "+2016091",
        "2016-9-1",
        "20160901\n",
    ]
    malformed += [
        "2016091\t",
        "2016.091",
        "2e160901",
        "２０１６０９０１",
        "201609011",
        None,
    ]
    expected = {**dict.fromkeys(malformed), "20160901   ": date(2016, 9, 1)}
    assert_maps(spark, date_from_text(X), expected)


def test_to_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2016, 9, 1, 0, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
    ]
    assert set(evaluate(spark, to_utc_date(X), timestamps).values()) == {
        ts.date() for ts in timestamps
    }


def test_term_arithmetic(spark):
    assert_maps(
        spark, next_term(col(X)), {"20161": "20162", "20162": "20163", "20163": "20171"}
    )
    expected_codes = {
        "20161": 215,
        "20162": 316,
        "20153": 115,
        "20001": 299,
        "20002": 300,
    }
    assert_maps(spark, state_code(col(X)), expected_codes)


def test_is_valid_term_accepts_only_well_formed_terms(spark):
    invalid_terms = ["10003", "99991", "20164", "2016", "20161\n", " 20161", ""]
    expected = {**dict.fromkeys(invalid_terms, False), "10011": True, "99983": True}
    assert_maps(spark, is_valid_term(col(X)), expected)


def test_isin_padded_ignores_only_trailing_spaces(spark):
    non_matches = dict.fromkeys([" 13204", "13204\t", "132040", "132"], False)
    expected = {**non_matches, "13204": True, "13201  ": True, None: None}
    assert_maps(spark, isin_padded(X, ["13204", "13201"]), expected)


def test_ascii_upper_converts_only_ascii_letters(spark):
    assert_maps(spark, ascii_upper(X), {"81r": "81R", "ßé": "ßé"})


def test_band_boundaries_are_exclusive(spark):
    def get_bands(skill, *scores):
        bands_col = struct(band_containing("skill", X), band_reached("skill", X))
        bands_by_score = evaluate(
            spark, bands_col, map(Decimal, scores), skill=lit(skill)
        )
        return [tuple(bands_by_score[Decimal(score)]) for score in scores]

    esol_bands = get_bands("R", "178.999", "179", "179.5", "180", "190", "190.5", "999")
    assert esol_bands == [
        (0, 0),
        (None, 0),
        (None, 1),
        (None, 1),
        (None, 1),
        (None, 2),
        (None, 6),
    ]
    assert get_bands("MA", "1.9", "2.001", "8.9", "9") == [
        (None, 0),
        (1, 1),
        (None, 3),
        (None, 4),
    ]


def test_representative_score_preserves_bands_and_reduces_cardinality(spark):
    scores_df = spark.range(1, 300_000).selectExpr(
        "explode(array('R', 'MA')) AS skill",
        "cast(id * 0.001 AS decimal(8, 3)) AS score",
    )
    mapped_df = scores_df.withColumn("stand_in", representative_score("score"))
    for band_fn in (band_containing, band_reached):
        assert mapped_df.filter(
            ~band_fn("skill", "score").eqNullSafe(band_fn("skill", "stand_in"))
        ).isEmpty()
    assert mapped_df.select("stand_in").distinct().count() < 40
