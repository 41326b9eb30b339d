"""Tests that estimates stay within error bounds and solver results satisfy their equations."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, rand, rtrim, when

from milepost.models.courses import course_difficulty_effects
from milepost.plans import estimates
from milepost.plans.score_reports import level_progression_odds
from milepost.rules import ADULT_EDUCATION_ICS
from milepost.sources.records import InMemoryReader, open_source
from tests.college import College
from tests.results import to_row_counts, rows, get_sql_rows


@pytest.fixture(scope="module")
def crowd(spark, messy):
    """Extend the messy reports with enough synthetic students that sketches are no longer exact."""
    reader = open_source(spark, messy)
    synthetic_df = spark.range(240_000).selectExpr(
        "concat('C', id % 150000)",
        "element_at(array('214', '215', '216'), int(id DIV 80000) + 1)",
    )
    reports_df = reader.raw("reported_classes").union(
        synthetic_df.selectExpr("*", "'13204'", "'B'")
    )
    return {"reported_classes": reports_df, "term_xwalk": reader.raw("term_xwalk")}


@pytest.fixture(scope="module")
def crowd_rows(spark, crowd):
    reports_df = InMemoryReader(spark, crowd).reported_classes().where("ics_num <> ''")
    return reports_df.select(
        "stdnt_id", "state_year", "reporting_year", "ics_num"
    ).toPandas()


def test_headcounts_are_within_five_percent_and_ignore_duplicates(
    spark, crowd, crowd_rows
):
    estimated_df = estimates.approx_student_headcounts(
        spark, InMemoryReader(spark, crowd)
    )
    students_by_group = defaultdict(list)
    for student, year, _, ics in crowd_rows.itertuples(index=False):
        for key in (
            ("year_ics", year, ics),
            ("year", year, "ALL"),
            ("ics", "ALL", ics),
        ):
            students_by_group[key].append(student)
        students_by_group["all", "ALL", "ALL"].append(student)
    actual = {row[:3]: row[3:] for row in estimated_df.collect()}
    assert actual.keys() == students_by_group.keys()
    for key, students in students_by_group.items():
        assert actual[key] == (
            len(students),
            pytest.approx(len(set(students)), rel=0.05, abs=2),
        )

    reports_df = crowd["reported_classes"]
    duplicated_tables = {
        **crowd,
        "reported_classes": reports_df.union(reports_df).orderBy(rand(1)).coalesce(1),
    }
    reestimated_df = estimates.approx_student_headcounts(
        spark, InMemoryReader(spark, duplicated_tables)
    )
    assert rows(reestimated_df.drop("class_rows")) == rows(
        estimated_df.drop("class_rows")
    )


def test_headcounts_update_incrementally_without_historical_rows(spark, tmp_path):
    for term, students in (("20171", "ab"), ("20172", "bcd")):
        college = College()
        for student in students:
            college.reported_class(student, term, "13204")
        source = college.write(tmp_path / term)
        totals_df = estimates.approx_student_headcounts(
            spark, source, tmp_path / "out", [term]
        )
    assert rows(totals_df, "class_rows", "students") == {(5, 4): 4}


def test_year_overlap_error_is_within_three_percent_of_union(spark, crowd, crowd_rows):
    adult_ed_pdf = crowd_rows[crowd_rows.ics_num.isin(ADULT_EDUCATION_ICS)]
    students = adult_ed_pdf.groupby("reporting_year").stdnt_id.agg(set).to_dict()
    actual = estimates.approx_year_overlap(
        spark, InMemoryReader(spark, crowd)
    ).collect()
    assert sorted(row[:2] for row in actual) == list(combinations(sorted(students), 2))
    for a, b, est_union, est_intersection in actual:
        union = len(students[a] | students[b])
        intersection = len(students[a] & students[b])
        assert (est_union, est_intersection) == pytest.approx(
            (union, intersection), abs=max(2, 0.03 * union)
        )
        assert 0 <= est_intersection <= est_union


def test_percentiles_are_observed_scores_within_one_percent_rank_error(spark, messy):
    scores = defaultdict(list)
    for _, skill, day, score, _ in get_sql_rows(messy, "daily_skill_scores"):
        scores[skill, day.year].append(score)
    actual = estimates.approx_score_percentiles(spark, messy).collect()
    assert len(actual) == len(scores)
    for row in actual:
        sorted_scores = sorted(scores[row.skill, row.test_year])
        n = row.n
        assert (n, row.min_score, row.max_score) == (
            len(sorted_scores),
            sorted_scores[0],
            sorted_scores[-1],
        )
        for quantile, score in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert score in sorted_scores
            assert bisect_left(sorted_scores, score) <= (quantile + 0.01) * n + 1
            assert bisect_right(sorted_scores, score) >= (quantile - 0.01) * n - 1


def test_heavy_key_threshold_is_one_thousandth_of_table_rows(spark, messy):
    expected = []
    for source, query_name, key_index in (
        ("log_student", "clean_log", 1),
        ("test_student", "clean_tests", 0),
        ("class_course", "clean_classes", 1),
    ):
        counts = Counter(row[key_index] for row in get_sql_rows(messy, query_name))
        total = counts.total()
        expected += [
            (source, key, n, total) for key, n in counts.items() if n * 1000 >= total
        ]
    assert rows(estimates.approx_heavy_keys(spark, messy)) == to_row_counts(*expected)


def test_detects_heavy_keys_when_cardinality_exceeds_sketch_capacity(spark, messy):
    reader = open_source(spark, messy)
    id_col = col("id")
    student_col = (
        when(id_col % 3 == 0, "hot ")
        .when(id_col % 300 == 1, None)
        .when(id_col % 600 == 2, "spread")
        .when(id_col % 2400 == 4, "light")
        .when(id_col < 911, "early")
        .otherwise(id_col.cast("string"))
    )
    log_df = spark.range(600_000, numPartitions=7).select(student_col.alias("stdnt_id"))
    tables = {
        name: reader.raw(name).limit(0) for name in ("subtests", "class_enrollments")
    }
    tables["class_log"] = reader.raw("class_log").limit(0).unionByName(log_df, True)
    exact_counts = dict(
        log_df.groupBy(rtrim("stdnt_id")).count().where("count > 1").collect()
    )

    actual = estimates.approx_heavy_keys(spark, InMemoryReader(spark, tables)).collect()
    assert exact_counts["early"] == 600
    assert Counter(row.key_value for row in actual) == Counter(
        ["hot", None, "spread", "early"]
    )
    for row in actual:
        assert (row.source, row.total_rows) == ("log_student", 600_000)
        assert 0 <= row.est_rows - exact_counts[row.key_value] < 300


def test_band_odds_equal_mean_odds_of_transition_targets(spark, messy):
    daily_scores = sorted(get_sql_rows(messy, "daily_skill_scores"))
    transitions, odds = defaultdict(list), {}
    for current_row, next_row in zip(daily_scores, [*daily_scores[1:], ()]):
        skill, band = current_row[1], current_row[-1]
        top_band = 6 if skill in ("R", "L") else 4
        odds |= {(skill, top_band): 1.0, (skill, None): 0.0}
        if band < top_band:
            transitions[skill, band].append(
                next_row[-1] if next_row[:2] == current_row[:2] else None
            )

    actual = level_progression_odds(spark, messy).collect()
    odds |= {(row.skill, row.band): row.reach_top for row in actual}
    assert len(actual) == len(transitions)
    for skill, band, count, exits, reach_top in actual:
        targets = transitions[skill, band]
        assert (count, exits) == (len(targets), targets.count(None))
        assert reach_top == pytest.approx(
            sum(odds[skill, target] for target in targets) / count, abs=1e-12
        )


def test_odds_are_exactly_zero_when_top_band_is_unreachable(spark, tmp_path):
    college = College()
    for day, score in enumerate((1.0, 3.0, 1.0, 1.0), start=20160901):
        college.sits("circling", "MA", day, score)
    college.sits("rising", "MA", 20160901, 7.0)
    college.sits("rising", "MA", 20160902, 9.0)
    odds_df = level_progression_odds(spark, college.write(tmp_path)).select(
        "band", "reach_top"
    )
    assert dict(odds_df.collect()) == {0: 0.0, 1: 0.0, 3: 1.0}


def test_course_effects_match_ten_backfitting_iterations(spark, messy):
    active_rows = get_sql_rows(messy, "active_seats")
    enrollments = [
        (student, course, passed)
        for student, course, *_, graded, passed in active_rows
        if graded
    ]
    global_mean = sum(passed for *_, passed in enrollments) / len(enrollments)

    def fit_effects(key_index, other_effects):
        residuals = defaultdict(list)
        for row in enrollments:
            residuals[row[key_index]].append(
                row[2] - global_mean - other_effects.get(row[1 - key_index], 0)
            )
        return {
            key: sum(values) / (len(values) + 5) for key, values in residuals.items()
        }

    course_effects = {}
    for _ in range(10):
        course_effects = fit_effects(1, fit_effects(0, course_effects))

    actual = course_difficulty_effects(spark, messy).collect()
    assert len(actual) == len(course_effects)
    for course, *metrics in actual:
        outcomes = [passed for _, crs_id, passed in enrollments if crs_id == course]
        expected = [
            len(outcomes),
            sum(outcomes) / len(outcomes),
            global_mean + course_effects[course],
        ]
        assert metrics == pytest.approx(expected, abs=1e-12)
