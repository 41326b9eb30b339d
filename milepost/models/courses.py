"""Course difficulty estimates and headcount forecasts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from milepost.errors import InvalidRequestError
from milepost.operators.completions import seat_results
from milepost.rules import DEFAULT_RUN_TERM
from milepost.sources.outputs import Location, Outputs
from milepost.sources.records import Source, open_source
from milepost.sources.scratch import materialize

# Course effects are broadcast up to this many courses; above it, a shuffle join is used.
_MAX_BROADCAST_COURSES = 500_000

_TERMS_PER_YEAR = 3

# Weights for a course's share of seats: older years decay, and the same season counts for more.
_YEARLY_DECAY = 0.5
_SAME_SEASON_WEIGHT = 1.5


def course_difficulty_effects(
    spark: SparkSession, source: Source, sweeps: int = 10, shrinkage: float = 5.0
) -> DataFrame:
    """Compute each course's pass rate, both raw and adjusted for student ability.

    A seat's result is modelled as the overall rate plus a student effect plus a course effect.
    Each sweep refits the student effects and then the course effects, shrinking both towards zero
    as if they had ``shrinkage`` additional average seats. Seats are aggregated to one row per
    student and course and repartitioned by student once; every sweep reuses that shuffle.
    """
    if sweeps < 1:
        raise InvalidRequestError("the effects are fitted in at least one sweep")
    records = open_source(spark, source)
    graded = records.classes(active_only=True).filter(col("grade") != "")
    seat_counts = materialize(
        seat_results(graded, records.lookup("code_values"))
        .groupBy("stdnt_id", "crs_id")
        .agg(count("*").alias("seats"), count_if("passed").alias("passed"))
    )
    seats, passed = col("seats"), col("passed")
    overall_rate, course_count = seat_counts.agg(
        zeroifnull(F.sum(passed) / F.sum(seats)), count_distinct("crs_id")
    ).first()

    student_window = Window.partitionBy("stdnt_id")
    residual = passed - overall_rate * seats
    student_effect = F.sum(residual - seats * col("effect")).over(student_window) / (
        F.sum(seats).over(student_window) + shrinkage
    )
    course_effect = F.sum(residual - seats * col("student_effect")) / (
        F.sum(seats) + shrinkage
    )
    totals = (F.sum(seats).alias("seats"), F.sum(passed).alias("passed"))

    by_student = seat_counts.repartition("stdnt_id")
    with_course_effects = by_student.withColumn("effect", lit(0.0))
    for _ in range(sweeps):
        with_student_effects = with_course_effects.withColumn(
            "student_effect", student_effect
        )
        courses = with_student_effects.groupBy("crs_id").agg(
            *totals, course_effect.alias("effect")
        )
        effects = courses.select("crs_id", "effect")
        if course_count <= _MAX_BROADCAST_COURSES:
            effects = broadcast(effects)
        with_course_effects = by_student.join(effects, "crs_id", "left")
    return courses.select(
        "crs_id",
        "seats",
        (passed / seats).alias("raw_rate"),
        (overall_rate + col("effect")).alias("adjusted_rate"),
    )


def headcount_forecast(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    first_term: str = DEFAULT_RUN_TERM,
) -> DataFrame:
    """Forecast each course's headcount for one year of terms, using only earlier terms.

    Per-course history is noisy, so the forecast is top-down: the college total for the same term a
    year earlier is scaled by last year's growth and allocated by each course's recent share. The
    ``headcount_forecast`` report compares the total error with a baseline that repeats last year.
    """
    records = open_source(spark, source)
    calendar = records.calendar
    first_term_no = calendar[first_term].term_no
    if first_term_no + _TERMS_PER_YEAR - 1 > len(calendar.terms):
        raise InvalidRequestError(
            f"the calendar ends less than a year after {first_term}"
        )

    # Offsets are relative to the first forecast term, so past terms are negative.
    offset = col("offset")
    counts = materialize(
        records.classes(active_only=True)
        .join(calendar.lookup("term", "term_no"), "term")
        .groupBy("crs_id", (col("term_no") - first_term_no).alias("offset"))
        .agg(count_distinct("stdnt_id").alias("students"))
    )
    totals = dict(counts.filter(offset < 0).groupBy(offset).sum("students").collect())
    coefficients = [
        _forecast_coefficients(totals, horizon) for horizon in range(_TERMS_PER_YEAR)
    ]

    horizon = col("ahead")
    students = col("students")
    coefficient = when(offset < 0, get("coefficients", -offset - 1))
    forecast = (
        counts.select("*", posexplode(lit(coefficients)).alias("ahead", "coefficients"))
        .groupBy("crs_id", (horizon + first_term_no).alias("term_no"))
        .agg(
            zeroifnull(F.max(when(offset == horizon, students))).alias("actual"),
            zeroifnull(
                F.max(when(offset == horizon - _TERMS_PER_YEAR, students))
            ).alias("year_before"),
            F.round(F.sum(students * coefficient), 6).alias("forecast"),
        )
        .filter(col("forecast").isNotNull())
        .join(calendar.lookup("term_no", "term"), "term_no")
        .select("crs_id", "term", "actual", "year_before", "forecast")
    )
    errors = forecast.agg(
        F.sum(F.abs(col("forecast") - col("actual"))).alias("total_error"),
        F.sum(F.abs(col("year_before") - col("actual"))).alias("baseline_total_error"),
    )
    Outputs(spark, output).report("headcount_forecast").write(**errors.first().asDict())
    return forecast


def _forecast_coefficients(totals: dict[int, int], horizon: int) -> list[float]:
    """Return the coefficients for a course's headcount at lags 1, 2, ... for the given horizon."""
    lags = range(1, 1 - min(totals, default=-1))
    past_totals = [totals.get(-lag, 0) for lag in lags]
    last_year = sum(past_totals[:_TERMS_PER_YEAR])
    year_before = sum(past_totals[_TERMS_PER_YEAR : 2 * _TERMS_PER_YEAR])
    growth = max(0.0, 2 - year_before / last_year) if last_year and year_before else 1.0
    expected_total = growth * totals.get(horizon - _TERMS_PER_YEAR, 0)

    weights = [
        _YEARLY_DECAY ** ((lag - 1) // _TERMS_PER_YEAR)
        * (_SAME_SEASON_WEIGHT if (horizon + lag) % _TERMS_PER_YEAR == 0 else 1.0)
        for lag in lags
    ]
    weighted_total = (
        sum(weight * total for weight, total in zip(weights, past_totals)) or 1.0
    )
    return [expected_total * weight / weighted_total for weight in weights]
