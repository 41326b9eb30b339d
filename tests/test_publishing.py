"""Tests that a term's three result tables are published atomically to folder and database targets."""

import pytest

from milepost.errors import DuplicateKeyError, InvalidRequestError, LoadRejectedError
from milepost.plans.publishing import TARGET_SCHEMAS, Publication, term_results_publish
from milepost.plans.term_build import term_build_run
from milepost.sources.database import TableLoad
from milepost.sources.outputs import Outputs
from milepost.sources.targets import FolderTarget, open_target
from tests.college import HEADER, College
from tests.jdbc import URL, FakeJdbcDatabase
from tests.results import to_row_counts, rows

COMPARED_COLUMNS = ("table_name", "stdnt_id", "type", "designation", "cip_cd")
ANN_ROWS = [
    ("start_terms", "ann", "ESOL", None, None),
    ("designations", "ann", None, "L", None),
]
BEN_ROW = ("start_terms", "ben", "ABE", None, None)
CAL_ROW = ("points", "cal", None, None, "1532010301")


def build_small_college(maths_student="ben"):
    college = College()
    college.english_course("ENG1", "B")
    college.subject_course("MATH1", "MA", "1")
    college.direct_course("TRADE", "L9", "A")
    college.enroll("ann", "ENG1")
    college.sits("ann", "R", 20160801, 170)
    college.enroll(maths_student, "MATH1")
    for pass_date in ("20161101", "20161201"):
        college.passes("cal", "TRADE", on=pass_date)
    return college


def test_folder_target_is_unchanged_until_publish_succeeds(spark, tmp_path):
    report = Outputs(spark, tmp_path / "out").report("publication")

    def publish(college, **options):
        source = college.write(tmp_path / "in")
        return rows(
            term_results_publish(spark, source, tmp_path / "out", **options),
            *COMPARED_COLUMNS,
        )

    initial = publish(build_small_college())
    assert (initial, report.latest()["status"]) == (
        to_row_counts(*ANN_ROWS, BEN_ROW, CAL_ROW, CAL_ROW),
        "published",
    )

    college_with_long_id = build_small_college("dee")
    college_with_long_id.passes("ten letters", "TRADE")
    assert publish(college_with_long_id) == initial
    assert (
        report.latest()["status"] == "failed"
        and "id_too_long" in report.latest()["error"]
    )

    point_file = tmp_path / "points.csv"
    lines = [HEADER, "dee,ABE,B,20171", "eve,AHS,A,20171", ""]
    point_file.write_bytes("\n".join(lines).encode())
    assert publish(build_small_college("dee"), point_file=point_file) == initial
    with pytest.raises(LoadRejectedError, match="line_no 1.*bad_line_end"):
        publish(
            build_small_college("dee"), point_file=point_file, raise_if_refused=True
        )

    point_file.write_bytes("\r\n".join(lines).encode())
    dee_rows = [
        ("start_terms", "dee", "ABE", None, None),
        ("points", "dee", None, None, "1532010200"),
    ]
    updated = publish(build_small_college("dee"), point_file=point_file, program="ABE")
    assert updated == to_row_counts(*ANN_ROWS, CAL_ROW, CAL_ROW, *dee_rows)


def test_folder_target_is_unchanged_after_duplicate_key_or_write_failure(
    spark, tmp_path, stop_before
):
    target = FolderTarget(spark, tmp_path / "target")
    one_row_df = spark.range(1)
    two_row_df = spark.range(2)
    target.publish({"a": TableLoad(one_row_df), "b": TableLoad(one_row_df)})
    with pytest.raises(DuplicateKeyError):
        target.publish(
            {
                "a": TableLoad(two_row_df),
                "b": TableLoad(one_row_df.union(one_row_df), unique_by=["id"]),
            }
        )
    assert len(list(tmp_path.glob("target/data/*"))) == 1
    stop_before("target", 2)
    with pytest.raises(OSError, match="made-up stop"):
        target.publish({"a": TableLoad(two_row_df), "b": TableLoad(two_row_df)})
    assert [target.read(name, one_row_df.schema).count() for name in "abc"] == [1, 1, 0]


def test_term_build_publishes_to_database_with_custom_table_names(
    spark, tmp_path, monkeypatch
):
    database = FakeJdbcDatabase(spark, monkeypatch)
    table_names = {"points": "recalculated"}
    for table, schema in TARGET_SCHEMAS.items():
        database.sql(
            f"CREATE TABLE {table_names.get(table, table)} ({schema.toDDL().upper()})"
        )
        database.sql(
            f"INSERT INTO {table_names.get(table, table)} (stdnt_id) VALUES ('stale')"
        )
    database.attempts = [1, 1]

    def skip_stage(*args):
        return None

    source = build_small_college().write(tmp_path / "in")
    stage_overrides = {"first_half": skip_stage, "second_half": skip_stage}
    term_build_run(
        spark,
        source,
        tmp_path,
        publish_to=URL,
        target_names=table_names,
        **stage_overrides,
    )
    published_df = Publication(open_target(spark, URL), table_names).read()
    assert rows(published_df, *COMPARED_COLUMNS) == to_row_counts(
        *ANN_ROWS, BEN_ROW, CAL_ROW, CAL_ROW
    )
    assert database.tables() == ["designations", "recalculated", "start_terms"]


@pytest.mark.parametrize(
    "odd",
    [
        {"names": {"point": "x"}},
        {"names": {"points": "designations"}},
        {"program": "L9"},
    ],
)
def test_publication_rejects_invalid_table_names_and_programs(spark, tmp_path, odd):
    with pytest.raises(InvalidRequestError):
        Publication(FolderTarget(spark, tmp_path), **odd)
