"""Predict a term's test results from the data available on its first day."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    first,
    floor,
    get,
    greatest,
    isnull,
    lag,
    least,
    lit,
    median,
    percentile_approx,
    zeroifnull,
)

from milepost.functions.scores import band_upper_bounds
from milepost.functions.terms import season
from milepost.models.classifier import predict_outcome
from milepost.operators import scores
from milepost.operators.joins import broadcast_if_small
from milepost.operators.scores import SCORED_TEST_TYPES, STUDENT_SKILL_KEY
from milepost.rules import DEFAULT_RUN_TERM, SUBJECTS
from milepost.sources.outputs import Location, Outputs
from milepost.sources.records import Source, open_source
from milepost.sources.scratch import materialize

_DAYS_PER_QUARTER = 92


def _clip_feature(value: Column, limit: float) -> Column:
    """Clip a feature to ``[-limit, limit]`` so outliers cannot dominate. Nulls become 0."""
    return greatest(least(zeroifnull(value), lit(limit)), lit(-limit))


def level_gain_model(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    first_scored_term: str = DEFAULT_RUN_TERM,
) -> DataFrame:
    """Predict the probability that a student gains a band in a skill in a term, to target tutoring.

    The model is trained on terms before ``first_scored_term``. Features use only tests up to the
    term's first day: the pretest's distance to its band's upper bound, its age, and the gain rate.
    """
    records = open_source(spark, source)
    history_window = Window.partitionBy(*STUDENT_SKILL_KEY).orderBy("test_date")
    score = col("score").cast("double")
    history = scores.get_best_daily_scores(
        records.tests(SCORED_TEST_TYPES)
    ).withColumns(
        {
            "test_days": count("*").over(history_window),
            "last_gain": score - lag(score).over(history_window),
            "total_gain": score - first(score).over(history_window),
        }
    )
    upper_bounds = band_upper_bounds("skill")
    examples = scores.compute_term_gains(history, records.calendar).withColumns(
        {
            "gained": col("bands_gained") > 0,
            "band_width": get(upper_bounds, 1) - get(upper_bounds, 0),
            "to_band_top": get(upper_bounds, "pre.band") - col("pre_score"),
        }
    )

    width = col("band_width")
    distance = _clip_feature(col("to_band_top") / width, 2.0)
    is_subject = col("skill").isin(*SUBJECTS).cast("double")
    features = {
        "distance_to_band_top": distance,
        "above_all_bands": isnull("to_band_top"),
        "is_subject": is_subject,
        "distance_in_subject": distance * is_subject,
        "last_gain": _clip_feature(col("pre.last_gain") / width, 1.5),
        "pace": _clip_feature(
            col("pre.total_gain") / width / (col("pre.test_days") + 1), 1.0
        ),
        "first_test": col("pre.test_days") == 1,
        "pretest_quarters": datediff("begin_date", "pre_date") / _DAYS_PER_QUARTER,
        "summer": season(col("term")) == 3,
    }
    key_cols = [*STUDENT_SKILL_KEY, "term"]
    outputs = Outputs(spark, output)
    return predict_outcome(
        examples, key_cols, "gained", features, first_scored_term, outputs, "level_gain"
    )


def next_score_model(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    first_scored_term: str = DEFAULT_RUN_TERM,
    prior_examples: int = 50,
) -> DataFrame:
    """Predict each student's last score of a term, so that the right test form can be chosen.

    The prediction is the pretest score plus the median gain in earlier terms for the same skill and
    pretest age; medians are robust to mistyped scores. An age with ``n`` examples gets weight
    ``n / (n + prior_examples)``, and the remaining weight goes to the skill's overall median. The
    medians are saved to ``models/next_score``, and the ``next_score`` report compares each skill's
    median absolute error with a baseline that repeats the pretest score.
    """
    records = open_source(spark, source)
    outputs = Outputs(spark, output)
    daily = scores.get_best_daily_scores(records.tests(SCORED_TEST_TYPES))
    age = floor(datediff("begin_date", "pre_date") / _DAYS_PER_QUARTER)
    output_cols = [*STUDENT_SKILL_KEY, "term", "pre_score", "post_score"]
    examples = materialize(
        scores.compute_term_gains(daily, records.calendar).select(
            *output_cols, "gain", age.alias("age")
        )
    )
    is_training = col("term") < first_scored_term

    # Spark's median stores a count per distinct value, so round gains to tenths to limit memory.
    median_gains = outputs.table("models/next_score").replace(
        examples.filter(is_training)
        .groupingSets([["skill", "age"], ["skill"]], "skill", "age")
        .agg(
            median(F.round("gain", 1)).alias("median_gain"),
            count("*").alias("examples"),
        )
    )
    model = broadcast_if_small(median_gains)
    by_age = model.select(
        "skill", "age", col("median_gain").alias("age_gain"), "examples"
    )
    by_skill = model.filter(isnull("age")).select("skill", "median_gain")
    weight = col("examples") / (col("examples") + prior_examples)
    age_effect = weight * (col("age_gain") - col("median_gain"))
    expected_gain = zeroifnull("median_gain") + zeroifnull(age_effect)
    predictions = (
        examples.filter(~is_training)
        .join(by_age, ["skill", "age"], "left")
        .join(by_skill, "skill", "left")
        .select(
            *output_cols, (col("pre_score") + expected_gain).alias("predicted_score")
        )
    )

    def median_abs_error(pred_col: str) -> Column:
        return percentile_approx(
            F.abs(col(pred_col) - col("post_score")).cast("double"), 0.5
        )

    metrics = predictions.groupBy("skill").agg(
        count("*").alias("scored_rows"),
        median_abs_error("predicted_score").alias("median_error"),
        median_abs_error("pre_score").alias("baseline_median_error"),
    )
    outputs.report("next_score").write(
        skills=[row.asDict() for row in sorted(metrics.collect())]
    )
    return predictions
