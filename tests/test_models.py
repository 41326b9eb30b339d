"""Tests that models beat their baselines on held-out terms without leaking future data."""

import pandas as pd
import pytest
from pyspark.sql.functions import col, rtrim, when

from milepost.models.courses import headcount_forecast
from milepost.models.progress import level_gain_model, next_score_model
from milepost.models.students import stop_out_model, student_segments
from milepost.sources.outputs import Outputs
from milepost.sources.records import InMemoryReader, open_source
from milepost.sources.schemas import SCHEMAS
from tests.results import to_row_counts, rows, get_sql_rows


def load_with_modified_table(spark, source, table, transform):
    """Return a reader over the source tables with ``transform`` applied to ``table``."""
    get_path = open_source(spark, source).path
    dfs = {
        name: spark.read.schema(SCHEMAS[name]).parquet(get_path(name))
        for name in SCHEMAS
    }
    return InMemoryReader(spark, {**dfs, table: transform(dfs[table])})


def assert_beats_baseline(scored_pdf, label_column, training_labels, min_auc, report):
    labels = scored_pdf[label_column]
    u_statistic = (
        scored_pdf.probability.rank()[labels].sum()
        - labels.sum() * (labels.sum() + 1) / 2
    )
    auc = u_statistic / labels.sum() / (~labels).sum()
    mse = ((scored_pdf.probability - labels) ** 2).mean()
    baseline_mse = ((pd.Series(training_labels).mean() - labels) ** 2).mean()
    assert scored_pdf.probability.between(0, 1).all()
    assert auc >= min_auc
    assert mse < baseline_mse
    assert report["area_under_roc"] == pytest.approx(auc, abs=0.001)
    assert report["mean_squared_error"] == pytest.approx(mse)
    assert report["baseline_mean_squared_error"] == pytest.approx(baseline_mse)


def assert_same_first_term(original_pdf, perturbed_pdf, join_keys, column):
    joined_pdf = original_pdf[original_pdf.term == "20171"].merge(
        perturbed_pdf, on=[*join_keys, "term"], how="left"
    )
    assert len(joined_pdf) > 100
    assert joined_pdf[f"{column}_y"].to_numpy() == pytest.approx(
        joined_pdf[f"{column}_x"].to_numpy()
    )


@pytest.fixture(scope="module")
def other_future_scores(spark, sample):
    """Return the sample dataset with every score after the first day of term 20171 halved."""
    perturbed_score = col("tst_scr") / when(rtrim("tst_dt") > "20160822", 2).otherwise(
        1
    )
    return load_with_modified_table(
        spark, sample, "subtests", lambda df: df.withColumn("tst_scr", perturbed_score)
    )


def test_level_gain_model_beats_baseline_without_leakage(
    spark, sample, other_future_scores, tmp_path
):
    examples = [
        (*row[:3], row[-1] > 0) for row in get_sql_rows(sample, "term_score_gains")
    ]
    result_df = level_gain_model(spark, sample, tmp_path)
    assert rows(result_df.drop("probability")) == to_row_counts(
        *(row for row in examples if row[2] >= "20171")
    )
    scored_pdf = result_df.toPandas()
    training_labels = [row[3] for row in examples if row[2] < "20171"]
    report = Outputs(spark, tmp_path).report("level_gain").latest()
    assert_beats_baseline(scored_pdf, "gained", training_labels, 0.65, report)
    perturbed_pdf = level_gain_model(spark, other_future_scores).toPandas()
    assert_same_first_term(
        scored_pdf, perturbed_pdf, ["stdnt_id", "skill"], "probability"
    )


def test_next_score_model_beats_baseline_without_leakage(
    spark, sample, other_future_scores, tmp_path
):
    examples = [
        (*row[:3], row[4], row[6]) for row in get_sql_rows(sample, "term_score_gains")
    ]
    result_df = next_score_model(spark, sample, tmp_path)
    holdout_rows = to_row_counts(*(row for row in examples if row[2] >= "20171"))
    assert rows(result_df.drop("predicted_score")) == holdout_rows
    scored_pdf = result_df.toPandas().astype({"pre_score": float, "post_score": float})
    abs_errors = (
        scored_pdf[["predicted_score", "pre_score"]]
        .sub(scored_pdf.post_score, axis=0)
        .abs()
    )
    median_errors = abs_errors.groupby(scored_pdf.skill).median()
    assert (median_errors.predicted_score <= 0.85 * median_errors.pre_score).all()
    assert len(Outputs(spark, tmp_path).report("next_score").latest()["skills"]) == len(
        median_errors
    )
    perturbed_pdf = next_score_model(spark, other_future_scores).toPandas()
    assert_same_first_term(
        scored_pdf, perturbed_pdf, ["stdnt_id", "skill"], "predicted_score"
    )


def test_stop_out_model_beats_baseline_without_leakage(spark, sample, tmp_path):
    next_terms = {row[0]: row[-2] for row in get_sql_rows(sample, "calendar")}
    student_terms = {
        (row[0], row[2])
        for row in get_sql_rows(sample, "active_seats")
        if row[2] in next_terms
    }
    last_term = max(term for _, term in student_terms)
    examples = [
        (student, term, (student, next_terms[term]) not in student_terms)
        for student, term in student_terms
        if term < last_term
    ]
    result_df = stop_out_model(spark, sample, tmp_path)
    assert rows(result_df.drop("probability")) == to_row_counts(
        *(row for row in examples if row[1] >= "20171")
    )
    scored_pdf = result_df.toPandas()
    training_labels = [row[2] for row in examples if row[1] < "20171"]
    report = Outputs(spark, tmp_path).report("stop_out").latest()
    assert_beats_baseline(scored_pdf, "stopped_out", training_labels, 0.60, report)

    def drop_spring_term(df):
        return df.where(rtrim("eff_trm") != "20172")

    perturbed_df = stop_out_model(
        spark,
        load_with_modified_table(spark, sample, "class_enrollments", drop_spring_term),
    )
    assert_same_first_term(
        scored_pdf, perturbed_df.toPandas(), ["stdnt_id"], "probability"
    )


def test_segments_explain_half_of_variance_regardless_of_row_order(
    spark, sample, tmp_path
):
    result_df = student_segments(spark, sample, tmp_path)
    students_pdf = result_df.toPandas().set_index("stdnt_id").sort_index()
    features = students_pdf.drop(columns="segment")

    passing_grades = {grade for (grade,) in get_sql_rows(sample, "passing_grades")}
    class_rows = get_sql_rows(sample, "clean_classes")
    outcomes = [
        (*row[:4], txn_type == "D", grade in passing_grades)
        for *row, grade, txn_type in class_rows
    ]
    key_columns = ["stdnt_id", "crs_id", "term", "ref_num"]
    enrollments_pdf = (
        pd.DataFrame(outcomes, columns=[*key_columns, "dropped", "passed"])
        .groupby(key_columns)
        .any()
    )
    by_student = enrollments_pdf.reset_index().groupby("stdnt_id")
    term_counts = by_student.term.nunique()
    expected = [
        term_counts,
        by_student.size() / term_counts,
        by_student.dropped.mean(),
        by_student.passed.mean(),
    ]
    assert (features.to_numpy() == pd.concat(expected, axis=1).to_numpy()).all()

    scaled_features = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled_features - scaled_features.groupby(
        students_pdf.segment
    ).transform("mean")
    assert set(students_pdf.segment) == set(range(6))
    assert (residuals**2).sum().sum() <= 0.5 * (scaled_features**2).sum().sum()
    summary_df = Outputs(spark, tmp_path).table("segment_summary").read()
    assert rows(summary_df, "segment", "students") == to_row_counts(
        *students_pdf.segment.value_counts().items()
    )

    shuffled_source = load_with_modified_table(
        spark, sample, "class_enrollments", lambda df: df.repartition(5)
    )
    assert rows(student_segments(spark, shuffled_source)) == rows(result_df)


def test_headcount_forecast_beats_prior_year_baseline_without_leakage(
    spark, sample, tmp_path
):
    result_df = headcount_forecast(spark, sample, tmp_path)
    known_terms = {row[0] for row in get_sql_rows(sample, "calendar")}
    enrollments = {
        row[:3] for row in get_sql_rows(sample, "active_seats") if row[2] in known_terms
    }
    headcounts = to_row_counts(*(row[1:] for row in enrollments))
    expected = [
        (
            course,
            f"2017{season}",
            headcounts[course, f"2017{season}"],
            headcounts[course, f"2016{season}"],
        )
        for course in {course for course, term in headcounts if term < "20171"}
        for season in "123"
    ]
    assert rows(result_df.drop("forecast")) == to_row_counts(*expected)

    courses_pdf = result_df.toPandas()
    total_error = (courses_pdf.forecast - courses_pdf.actual).abs().sum()
    baseline_error = (courses_pdf.year_before - courses_pdf.actual).abs().sum()
    assert (courses_pdf.forecast >= 0).all()
    assert total_error < baseline_error
    report = Outputs(spark, tmp_path).report("headcount_forecast").latest()
    assert report == {
        "total_error": pytest.approx(total_error),
        "baseline_total_error": baseline_error,
    }

    past_source = load_with_modified_table(
        spark, sample, "class_enrollments", lambda df: df.where("eff_trm < '20171'")
    )
    columns = ("crs_id", "term", "forecast")
    assert rows(headcount_forecast(spark, past_source), *columns) == rows(
        result_df, *columns
    )
