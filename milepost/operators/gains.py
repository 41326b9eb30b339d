"""Level gains: pretest eligibility, post-test scores and points for completed bands.

Classes are never joined directly to tests. Classes with the same band and dates are deduplicated
into one *range*, tests are aggregated per day, and each range looks up running totals at its four
boundaries. The rows per student in a task are therefore bounded by the number of calendar days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bool_or,
    col,
    count,
    date_sub,
    explode,
    expr,
    get,
    getbit,
    greatest,
    last,
    lit,
    min_by,
    posexplode,
    sequence,
    struct,
    when,
)

from milepost.functions.scores import band_containing, band_reached, top_band
from milepost.functions.text import recode
from milepost.operators.held_points import POINT, exclude_held_points
from milepost.operators.joins import join_on
from milepost.rules import (
    ABE,
    CIP_CODES,
    ENGLISH_BANDS,
    ESOL,
    LEVEL_POINTS,
    SUBJECT_BANDS,
)

_RANGE_KEY = [
    "stdnt_id",
    "strand",
    "run_term",
    "pre_from",
    "reg_date",
    "post_from",
    "post_to",
]
_BANDS = range(max(len(ENGLISH_BANDS), len(SUBJECT_BANDS)))
_BEFORE_PRE, _END_OF_PRE, _BEFORE_POST, _END_OF_POST = range(4)


def deduplicate_ranges(class_windows: DataFrame) -> DataFrame:
    """Return one row per range key and band, with the ``seq`` and ``crs_id`` of its first class.

    Other classes in a range have identical results, and the first takes precedence for all points.
    """
    return class_windows.groupBy(*_RANGE_KEY, "band").agg(
        F.min("seq").alias("seq"), min_by("crs_id", "seq").alias("crs_id")
    )


def with_skill(ranges: DataFrame, designations: DataFrame | None) -> DataFrame:
    """Add the ``skill`` that a range is tested on: its subject, or the student's designation.

    The skill is null for ESOL ranges without a designation.
    """
    skill = when(col("strand") != ESOL, col("strand"))
    if designations is None:
        return ranges.withColumn("skill", skill)
    designation_lookup = designations.select("stdnt_id", "run_term", "designation")
    return (
        ranges.join(designation_lookup, ["stdnt_id", "run_term"], "left")
        .withColumn("skill", skill.otherwise(col("designation")))
        .drop("designation")
    )


def aggregate_daily_scores(scores: DataFrame) -> DataFrame:
    """Aggregate ``explode_scores_by_skill`` rows per day: count, best score and count per band."""
    return (
        scores.withColumn("inside", band_containing("skill", "score"))
        .groupBy("stdnt_id", "skill", col("test_date").alias("day"))
        .agg(
            count("*").alias("tests"),
            F.max("score").alias("best"),
            *(expr(f"count_if(inside = {band}) AS inside_{band}") for band in _BANDS),
        )
    )


def with_range_metrics(ranges: DataFrame, daily_scores: DataFrame) -> DataFrame:
    """Add pretest and post-test metrics to each range from ``aggregate_daily_scores`` output.

    ``pretests`` counts the scores in the pretest range, ``in_band`` those strictly inside the
    range's band, and ``passed`` is true if ``in_band`` is positive. ``post_tests`` counts the
    scores in the post-test range; ``test_date`` is the latest post-test date and ``score`` is that
    day's best. Duplicate scores affect only the three counts.
    """
    boundary_dates = array(
        date_sub("pre_from", 1), "reg_date", date_sub("post_from", 1), "post_to"
    )
    boundaries = ranges.select("*", posexplode(boundary_dates).alias("edge", "day"))

    running_window = (
        Window.partitionBy("stdnt_id", "skill")
        .orderBy("day", asc_nulls_first("edge"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_band_counts = {
        band: F.sum(f"inside_{band}").over(running_window) for band in _BANDS
    }
    running_totals = boundaries.unionByName(
        daily_scores, allowMissingColumns=True
    ).select(
        *ranges.columns,
        "edge",
        F.sum("tests").over(running_window).alias("tests"),
        recode(col("band"), running_band_counts).alias("inside"),
        F.max(when(col("edge").isNull(), col("day")))
        .over(running_window)
        .alias("last_day"),
        last("best", ignorenulls=True).over(running_window).alias("last_score"),
    )

    post_test_count = greatest(_between("tests", _BEFORE_POST, _END_OF_POST), lit(0))
    return (
        running_totals.filter(col("edge").isNotNull())
        .groupBy(*ranges.columns)
        .agg(
            _between("tests", _BEFORE_PRE, _END_OF_PRE).alias("pretests"),
            _between("inside", _BEFORE_PRE, _END_OF_PRE).alias("in_band"),
            post_test_count.alias("post_tests"),
            when(
                post_test_count > 0, _value_at_boundary("last_day", _END_OF_POST)
            ).alias("test_date"),
            when(
                post_test_count > 0, _value_at_boundary("last_score", _END_OF_POST)
            ).alias("score"),
        )
        .withColumn("passed", col("in_band") > 0)
    )


def _value_at_boundary(column: str, boundary: int) -> Column:
    """Build an aggregate that returns the column's value at the given range boundary."""
    return expr(f"max(CASE edge WHEN {boundary} THEN {column} END)")


def _between(total_col: str, start_boundary: int, end_boundary: int) -> Column:
    """Build an aggregate that returns the change in a running total between two boundaries."""
    sign = f"CASE edge WHEN {start_boundary} THEN -1 WHEN {end_boundary} THEN 1 END"
    return expr(f"coalesce(sum({total_col} * {sign}), 0)")


def gaining_ranges(ranges: DataFrame, scores: DataFrame) -> DataFrame:
    """Return ranges with a qualifying pretest and a level gain, along with their post-test.

    ``scores`` comes from ``explode_scores_by_skill``. The result matches the point-earning rows of
    ``with_range_metrics`` without the counts, so each range needs only its two end dates: the
    latest qualifying test on or before each must not precede the corresponding start date.
    """
    daily_scores = (
        scores.withColumn("inside", band_containing("skill", "score"))
        .groupBy("stdnt_id", "skill", col("test_date").alias("day"))
        .agg(
            F.max("score").alias("best"), expr("bit_or(shiftleft(1, inside)) AS bands")
        )
    )
    key_cols = ["stdnt_id", "skill", "strand", "run_term", "seq", "crs_id", "band"]
    end_boundaries = ranges.filter(col("skill").isNotNull()).selectExpr(
        *key_cols,
        "stack(2, false, pre_from, reg_date, true, post_from, post_to) AS (post, since, day)",
    )

    running_window = (
        Window.partitionBy("stdnt_id", "skill")
        .orderBy("day", asc_nulls_first("post"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def get_latest_date(condition: Column) -> Column:
        return F.max(when(condition, col("day"))).over(running_window)

    latest_by_band = {
        band: get_latest_date(getbit("bands", lit(band)) == 1) for band in _BANDS
    }
    is_post = col("post")
    test_date = when(is_post, get_latest_date(is_post.isNull())).otherwise(
        recode(col("band"), latest_by_band)
    )
    score = last("best", ignorenulls=True).over(running_window)
    return (
        end_boundaries.unionByName(daily_scores, allowMissingColumns=True)
        .select(
            *key_cols,
            "post",
            "since",
            test_date.alias("test_date"),
            score.alias("score"),
        )
        .filter((col("test_date") >= col("since")) & (~is_post | has_gain()))
        .groupBy(*key_cols)
        .agg(
            bool_or(~is_post).alias("passed"),
            *(
                F.max(when(is_post, col(name))).alias(name)
                for name in ("test_date", "score")
            ),
        )
        .filter(col("passed") & col("score").isNotNull())
    )


def measured_classes(class_windows: DataFrame, range_metrics: DataFrame) -> DataFrame:
    """Join each class to the metrics of its range."""
    metrics = range_metrics.drop("seq", "crs_id").withColumnRenamed(
        "band", "range_band"
    )
    same_band = col("band").eqNullSafe(col("range_band"))
    return join_on(class_windows, metrics, _RANGE_KEY, same_band).drop("range_band")


def has_gain() -> Column:
    """Check whether a row's post-test score completes at least the row's own band."""
    return band_reached("strand", "score") > col("band")


def level_gains(range_metrics: DataFrame) -> DataFrame:
    """Explode each row with a qualifying pretest into one point per completed band."""
    gains = range_metrics.filter(col("passed") & has_gain())
    return _explode_band_points(gains, band_reached("strand", "score"))


def potential_points(ranges: DataFrame) -> DataFrame:
    """Explode each range into every point it could earn, regardless of test scores."""
    below_top_band = ranges.filter(col("band").between(0, top_band("strand") - 1))
    return _explode_band_points(below_top_band, top_band("strand"))


def _explode_band_points(df: DataFrame, reached_band: Column) -> DataFrame:
    strand = col("strand")
    points = recode(
        strand, {name: lit(list(lcps)) for name, lcps in LEVEL_POINTS.items()}
    )
    return df.withColumn(
        "gained_band", explode(sequence("band", reached_band - 1))
    ).withColumns(
        {
            "program": when(strand == ESOL, ESOL).otherwise(ABE),
            "cip_cd": when(strand == ESOL, CIP_CODES[ESOL]).otherwise(CIP_CODES[ABE]),
            "lcp": get(points, "gained_band"),
        }
    )


def level_awards(range_metrics: DataFrame, held_points: DataFrame) -> DataFrame:
    """Award each gained point once, to the earliest run term and class, excluding held points."""
    gain = struct(
        "run_term", "seq", "crs_id", col("test_date").alias("completion_date")
    )
    earliest_gains = (
        level_gains(range_metrics)
        .groupBy(*POINT, "program", "strand")
        .agg(F.min(gain).alias("first"))
        .select(*POINT, "program", "strand", "first.*")
    )
    return exclude_held_points(earliest_gains, held_points)
