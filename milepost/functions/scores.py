"""Column expressions that map test scores to skills and functioning-level bands.

The band functions take column names. The skill column may contain a skill or a strand; either one
determines which scale applies to the score.
"""

from collections.abc import Callable, Sequence
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from milepost.functions.text import contains_letter
from milepost.rules import ENGLISH_BANDS, LISTENING, READING, SUBJECT_BANDS, SUBJECTS

Bands = Sequence[tuple[int | Decimal, int | Decimal]]


def english_skill(form: Column) -> Column:
    """Map an English test form to reading if it contains the reading code, otherwise listening."""
    return when(contains_letter(form, READING), READING).otherwise(LISTENING)


def _apply_skill_scale(skill: str, build_sql: Callable[[Bands], str]) -> Column:
    subject_case = when(col(skill).isin(*SUBJECTS), expr(build_sql(SUBJECT_BANDS)))
    return subject_case.otherwise(expr(build_sql(ENGLISH_BANDS)))


def band_reached(skill: str, score: str) -> Column:
    """Return the number of band upper bounds that the score strictly exceeds."""
    return _apply_skill_scale(
        skill, lambda bands: " + ".join(f"int({score} > {upper})" for _, upper in bands)
    )


def band_containing(skill: str, score: str) -> Column:
    """Return the band that strictly contains the score, or null on a bound or between bands."""

    def build_case_sql(bands: Bands) -> str:
        cases = (
            f"WHEN {score} > {lower} AND {score} < {upper} THEN {band}"
            for band, (lower, upper) in enumerate(bands)
        )
        return f"CASE {' '.join(cases)} END"

    return _apply_skill_scale(skill, build_case_sql)


def representative_score(score: str) -> Column:
    """Bucket a positive score into one of a few dozen values, preserving band bound comparisons."""
    bounds = sorted(
        {Decimal(bound) for band in (*ENGLISH_BANDS, *SUBJECT_BANDS) for bound in band}
    )
    cases = (
        f"WHEN {score} < {upper} THEN {(lower + upper) / 2} WHEN {score} = {upper} THEN {upper}"
        for lower, upper in pairwise(bounds)
    )
    return expr(f"CASE {' '.join(cases)} ELSE {bounds[-1] + 1} END")


def band_upper_bounds(skill: str) -> Column:
    """Return the upper bound of each band as an array."""
    return _apply_skill_scale(
        skill, lambda bands: f"array({', '.join(f'{upper}D' for _, upper in bands)})"
    )


def top_band(skill: str) -> Column:
    """Return the band of a student who has completed every level."""
    return _apply_skill_scale(skill, lambda bands: str(len(bands)))
