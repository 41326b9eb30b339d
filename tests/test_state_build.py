"""Tests for the state reporting build and the term run that orchestrates it."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from milepost.errors import InvalidRequestError, LoadRejectedError
from milepost.plans import state_build
from milepost.plans.state_build import BuildRequest
from milepost.plans.term_build import term_build_run
from milepost.sources.outputs import Outputs
from tests.college import College
from tests.results import to_row_counts, rows

ANN = "S00000001"
BEN = "S00000002"
CAL = "S00000003"
BEGIN, END = date(2016, 8, 22), date(2016, 12, 9)


def build_small_college():
    college = College()
    college.english_course("ENG1", "C")
    college.course("TRADE", "12101")
    college.direct_course("TRADE", "L9", "A")
    college.enroll(ANN, "ENG1", term="20163")
    college.enroll(ANN, "ENG1", on=20160901)
    college.enroll(ANN, "TRADE", on=20170109)
    college.enroll(BEN, "ENG1", term="20151")
    for grade_fields in (("20161101", "F"), ("20161201", "P")):
        college.add(
            "class_enrollments",
            BEN,
            "TRADE",
            "20171",
            "77",
            "20161130",
            *grade_fields,
            "A",
        )
    college.add("class_enrollments", CAL, "ENG1", "20171", "78", "", "", "", "D")
    college.point_file(
        1, f"{BEN},AHS,A,20171", f"{CAL},ABE-MA,B,20171", f"{ANN},AHS,A,20163"
    )
    college.point_file(2, f"{BEN},ESOL,C,20171", f"{BEN},L9,C,20171")
    for day, score in ((20160801, 9), (20170108, 2), (20170108, 3), (20170109, 8)):
        college.sits(ANN, "MA", day, score)
    college.sits("unlisted", "MA", 20160801, 5)
    college.rows["student_profiles"] += [
        (1, ANN, "20161", "19900101", "F", "O"),
        (4, ANN, "20161", "19900102", "F", "A"),
        (2, ANN, "20171", "19900102", "F ", "I"),
        (3, ANN, "20172", "19900102", "F", "O"),
        (5, BEN, "20162", "19900231", "m", "I"),
        (6, BEN, "20164", "19800101", "M", "O"),
    ]
    college.rows["acceleration_credits"] += [
        *[(1, ANN, "ART", "EXAM", Decimal(3), "20160822")] * 2,
        (2, ANN, "ART", "EXAM", Decimal(-1), "20170108"),
        (3, ANN, "ART", "EXAM", Decimal(9), "20170109"),
        (4, ANN, "ART", "EXAM", Decimal(9), "20160821"),
        (5, BEN, "ART", "WORK", Decimal(2), "20161001"),
        (6, BEN, "ART", "WORK", Decimal(-2), "20161002"),
    ]
    college.rows["certifications"] += [
        (1, BEN, "20171", "WELD", "F", "Y"),
        *[(2, BEN, "20171", "WELD", "P", "Y")] * 2,
        (3, BEN, "20171", "DESK", "P", "N"),
        (4, ANN, "20163", "CARE", "P", "Y"),
        (5, ANN, "20171", "CARE", "P", "Y"),
        (6, "unlisted", "20171", None, None, "Y"),
    ]
    college.rows["financial_aid"] += [
        *[(1, ANN, "20163", "CARE", Decimal(100))] * 2,
        (2, ANN, "20163", "CARE", Decimal(-30)),
        (3, ANN, "20163", "MERIT", Decimal(5)),
        (4, BEN, "20161", "CARE", Decimal(20)),
        (5, BEN, "20171", "CARE", Decimal(20)),
        (6, CAL, "20171", "CARE", Decimal(50)),
        (7, CAL, "20171", "CARE", Decimal(-50)),
        (8, CAL, "20174", "CARE", Decimal(50)),
    ]
    return college


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return build_small_college().write(tmp_path_factory.mktemp("state"))


def get_rows_by_type(df, record_type, *columns):
    return rows(df.filter(df.record_type == record_type), *columns)


def test_end_of_term_build_followed_by_beginning_of_term_build(spark, source, tmp_path):
    outputs = Outputs(spark, tmp_path)
    classes_df = state_build.state_build_first_half(spark, source, tmp_path)
    class_columns = (
        "stdnt_id",
        "state_code",
        "ics_num",
        "grade",
        "from_date",
        "to_date",
    )
    assert rows(classes_df, *class_columns) == to_row_counts(
        (ANN, 216, "13204", None, date(2016, 9, 1), None),
        (BEN, 216, "12101", "P", BEGIN, date(2016, 11, 30)),
    )

    result_df = state_build.state_build_second_half(spark, source, tmp_path)
    columns = ("stdnt_id", "code", "detail", "quantity")
    assert get_rows_by_type(result_df, 1, *columns, "student_type") == to_row_counts(
        (ANN, "F", "I", None, "continuing"),
        (BEN, "m", "I", None, "returning"),
        (CAL, None, None, None, "not_enrolled"),
    )
    assert get_rows_by_type(result_df, 2, *columns) == to_row_counts(
        (ANN, "TABE", "MA", 3)
    )
    assert get_rows_by_type(result_df, 3, *columns) == to_row_counts(
        (ANN, "ART", "EXAM", 2), (BEN, "ART", "WORK", 0)
    )
    assert get_rows_by_type(result_df, 4, *columns) == to_row_counts(
        (ANN, "13204", None, 1), (BEN, "12101", None, 1)
    )
    assert get_rows_by_type(result_df, 5, *columns) == to_row_counts(
        (BEN, "1532010301", "C", 2),
        (BEN, "1532010202", "A", 1),
        (CAL, "1532010301", "B", 1),
    )
    assert get_rows_by_type(result_df, 7, *columns[1:]) == to_row_counts(
        ("WELD", "F", 1),
        ("WELD", "P", 1),
        ("DESK", "P", 1),
        ("CARE", "P", 1),
        (None, None, 1),
    )
    assert get_rows_by_type(result_df, 9, *columns) == to_row_counts(
        (BEN, "WELD", "P", 1), (ANN, "CARE", "P", 1)
    )

    records_df = outputs.table(state_build.RECORDS).read()
    assert get_rows_by_type(records_df, 1, "birth_date") == to_row_counts(
        (date(1990, 1, 2),), (None,), (None,)
    )
    assert get_rows_by_type(records_df, 4, "program", "cip_cd") == to_row_counts(
        ("ESOL", "1532010300"), ("OTHER", None)
    )
    assert get_rows_by_type(
        records_df, 6, "level", "class_id", "developmental"
    ) == to_row_counts(
        ("C", "20171-ENG1-00000003", False), ("X", "20171-TRADE-77", False)
    )
    students_df = outputs.table(state_build.STUDENTS).read()
    assert rows(students_df, "stdnt_id", "classes") == to_row_counts(
        (ANN, 1), (BEN, 1), (CAL, 0)
    )
    errors_df = outputs.table(state_build.ERRORS).read()
    assert rows(errors_df, "stdnt_id", "rule_name", "records") == to_row_counts(
        (ANN, "added_after_term", 1),
        (BEN, "duplicate_point", 2),
        (CAL, "point_without_class", 1),
    )

    state_build.state_build_second_half(
        spark, source, tmp_path, run_kind="B", mode="8 "
    )
    history_df = outputs.table(state_build.RECORDS).read()
    assert rows(history_df, "record_type") == {(6,): 2, (4,): 2, (8,): 5, (1,): 4}
    assert get_rows_by_type(history_df, 8, "amount") == to_row_counts(
        (70,), (5,), (20,), (20,), (0,)
    )
    assert get_rows_by_type(history_df, 6, "grade") == {(None,): 2}
    assert rows(outputs.table(state_build.AREA_PATHS["E"]).read()) == rows(records_df)
    assert not outputs.table(state_build.AREA_PATHS["B"]).exists()


def test_student_records_are_built_for_every_term_with_aid(spark, source, tmp_path):
    records_df = state_build.state_build_per_term(spark, source, tmp_path)
    columns = (
        "stdnt_id",
        "term_no",
        "state_code",
        "residency",
        "classes",
        "aid_records",
    )
    assert rows(records_df, *columns, "aid_amount") == to_row_counts(
        (BEN, 1, 215, None, 0, 1, 20),
        (ANN, 2, 116, "A", 1, 2, 75),
        (BEN, 3, 216, "I", 1, 1, 20),
        (CAL, 3, 216, None, 0, 1, 0),
    )
    table_paths = Outputs(spark, tmp_path).table_set(state_build.BY_TERM).paths()
    aid_df = spark.read.parquet(table_paths[state_build.AID_RECORDS])
    assert rows(aid_df) >= to_row_counts(
        (ANN, "20163", "CARE", 70), (CAL, "20171", "CARE", 0)
    )


def test_term_run_reports_each_point_under_its_own_program(spark, source, tmp_path):
    term_build_run(spark, source, tmp_path)
    records_df = Outputs(spark, tmp_path).table(state_build.RECORDS).read()
    assert get_rows_by_type(
        records_df, 5, "stdnt_id", "program", "cip_cd"
    ) == to_row_counts((BEN, "L9", "1533010200"))


def test_term_parameters_and_build_schedule(spark, source):
    assert rows(state_build.state_term_parameters(spark, source)) == to_row_counts(
        (
            "20151",
            1,
            214,
            "20152",
            date(2014, 8, 22),
            date(2014, 12, 9),
            date(2015, 1, 9),
        ),
        ("20163", 2, 116, "20171", date(2016, 5, 8), date(2016, 8, 4), BEGIN),
        ("20171", 3, 216, "20172", BEGIN, END, date(2017, 1, 9)),
    )
    steps = defaultdict(list)
    for row in (
        state_build.state_build_schedule(spark, source).sort("step_no").collect()
    ):
        steps[row.run_kind, row.build_mode].append((row.record_type, row.term))
    per_term_steps = [(1, "20161"), (1, "20163"), (1, "20171")]
    assert steps == {
        ("B", "35"): [(record_type, "20171") for record_type in (6, 4, 1, 2)],
        ("E", "35"): [
            (record_type, "20171") for record_type in (6, 4, 9, 7, 3, 5, 1, 2)
        ],
        ("B", "8"): [(record_type, "20171") for record_type in (6, 4, 8)]
        + per_term_steps,
        ("E", "8"): [(record_type, "20171") for record_type in (6, 4, 9, 7, 3, 5, 8)]
        + per_term_steps,
    }


def test_each_validation_rule_flags_invalid_records(spark, tmp_path):
    college = College()
    college.reported_class(ANN, "20171", "13204")
    college.reported_class(ANN, "20171", "11101", level=None)
    college.reported_point(ANN, "20171", "ESOL", "A")
    college.reported_point(BEN, "20171", "ESOL", "Z")
    for _ in range(2):
        college.reported_class(ANN, "20171", "13204", level="b")
        college.reported_point(BEN, "20171", "ESOL", "B")
    college.add("reported_classes", "short", "999", None, "B")
    college.add("reported_points", ANN, "216", "153", " A", None)
    errors_df = state_build.state_error_capture(spark, college.write(tmp_path))
    assert rows(
        errors_df, "record_type", "rule_name", "field_value", "records"
    ) == to_row_counts(
        (6, "bad_level", "b", 2),
        (6, "bad_student_id", "short", 1),
        (6, "unknown_term", "999", 1),
        (6, "bad_category", None, 1),
        (5, "duplicate_point", "B", 2),
        (5, "point_without_class", "B", 2),
        (5, "bad_cip", "153", 1),
        (5, "bad_point", " A", 1),
        (5, "bad_submission_type", None, 1),
    )


def test_unknown_run_kind_or_mode_is_rejected(spark, source, tmp_path):
    for invalid_options in ({"run_kind": "X"}, {"mode": "5"}):
        with pytest.raises(InvalidRequestError):
            term_build_run(spark, source, tmp_path, **invalid_options)
    assert not any(tmp_path.iterdir())


def test_term_run_stops_at_failed_stage_and_clears_stale_points(
    spark, source, tmp_path
):
    outputs = Outputs(spark, tmp_path / "out")
    calls = []
    request = BuildRequest("20171", "E", "35", 216)

    def run(
        source,
        first_half=lambda records, outputs, request: calls.append(request),
        **options,
    ):
        calls.clear()
        return term_build_run(
            spark,
            source,
            outputs.location,
            first_half=first_half,
            second_half=lambda records, outputs, request, points: calls.append(
                points.count()
            ),
            **options,
        )

    def get_run_status():
        report = outputs.report("term_build").latest()
        points_df = outputs.table("recalculated_points").read()
        return report["stage"], report["status"], points_df.count()

    assert rows(run(source)) == to_row_counts(
        (BEN, "LE", "1532010301", "A", "20171", "Z", "8500")
    )
    assert (calls, get_run_status()) == ([request, 1], ("second_half", "done", 1))
    start_terms_df = outputs.table("start_terms").read()
    assert rows(start_terms_df) == to_row_counts(
        (ANN, "ESOL", "20171"), (BEN, "ESOL", "20171")
    )
    assert outputs.table("designations").exists()

    with pytest.raises(ZeroDivisionError):
        run(source, first_half=lambda *args: 1 / 0)
    assert (calls, get_run_status()) == ([], ("first_half", "failed", 0))

    college = build_small_college()
    college.passes("S0000000004", "TRADE")
    long_id_source = college.write(tmp_path / "too_wide")
    assert run(long_id_source).isEmpty()
    assert (calls, get_run_status()) == ([request], ("import", "failed", 0))
    with pytest.raises(LoadRejectedError, match="id_too_long"):
        run(long_id_source, raise_if_refused=True)
