"""Test data builder that assembles a synthetic college row by row and writes its source tables."""

import itertools
import os
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from typing import Self

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from milepost.rules import CIP_CODES
from milepost.sources.schemas import SCHEMAS

NOON = datetime(2016, 9, 1, 12, tzinfo=UTC)
HEADER = "StudentID,Type,COMP_POINT_ID,Term"


def _make_calendar_rows(year: int) -> list[tuple]:
    prev_year = year - 1
    academic_year = f"{year - 1}-{year}"
    next_academic_year = f"{year}-{year + 1}"
    return [
        (
            f"{year}1",
            f"2{prev_year % 100}",
            academic_year,
            f"{prev_year}0822",
            f"{prev_year}1209",
        ),
        (f"{year}2", f"3{year % 100}", academic_year, f"{year}0109", f"{year}0428"),
        (
            f"{year}3",
            f"1{year % 100}",
            next_academic_year,
            f"{year}0508",
            f"{year}0804",
        ),
    ]


def _to_arrow_table(table: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[table])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


class College:
    """Builds source tables, seeded with terms 20121 to 20183 and P as the only passing grade."""

    def __init__(self) -> None:
        self.rows: dict[str, list[tuple]] = {table: [] for table in SCHEMAS}
        self._numbers = itertools.count(1)
        for year in range(2012, 2019):
            self.rows["term_xwalk"] += _make_calendar_rows(year)
        self.add("code_values", 1, "GRADE", "P", "8", "Y")
        self.add("code_values", 2, "GRADE", "F", "8", "N")

    @classmethod
    def read(cls, folder: Path | str) -> Self:
        college = cls()
        for table, schema in SCHEMAS.items():
            arrow_table = pq.read_table(
                f"{folder}/{table}.parquet", columns=schema.names
            )
            college.rows[table] = [
                tuple(row.values()) for row in arrow_table.to_pylist()
            ]
        return college

    def write(self, folder: Path, followed: str | None = None) -> str:
        """Write one Parquet file per table, except ``followed``, which is a folder for ``deliver``."""
        folder.mkdir(exist_ok=True)
        for table, rows in self.rows.items():
            if table == followed:
                self.deliver(folder, table)
            else:
                pq.write_table(
                    _to_arrow_table(table, rows), folder / f"{table}.parquet"
                )
        return str(folder)

    def deliver(self, folder: Path, table: str) -> None:
        """Flush the table's buffered rows to a new file with a later mtime than previous files."""
        file_number = next(self._numbers)
        path = folder / f"{table}.parquet" / f"delivery-{file_number}.parquet"
        path.parent.mkdir(exist_ok=True)
        pq.write_table(_to_arrow_table(table, self.rows[table]), path)
        os.utime(path, (NOON.timestamp() + file_number,) * 2)
        self.rows[table] = []

    def add(self, table: str, *values: object) -> None:
        self.rows[table].append(values)

    def state_term(self, term: str) -> str:
        return next(row[1] for row in self.rows["term_xwalk"] if row[0] == term)

    def course(self, crs_id: str, ics_num: str) -> None:
        self.add("course_versions", crs_id, "20101", "", ics_num)

    def english_course(self, crs_id: str, level: str | None) -> None:
        self.course(crs_id, "13204")
        self.add(
            "point_catalog",
            crs_id,
            "AF",
            "",
            None,
            CIP_CODES["ESOL"],
            "20101",
            "",
            level,
        )

    def subject_course(self, crs_id: str, subject: str, level: str) -> None:
        self.course(crs_id, "13201")
        self.add("course_subjects", crs_id, subject, level)

    def priority_list(self, prefix: str, *points: str | None) -> None:
        for priority, lcp in enumerate(points, start=1):
            self.add(
                "point_catalog",
                prefix,
                "LS",
                lcp,
                priority,
                CIP_CODES["AHS"],
                "20101",
                "",
                "",
            )

    def direct_course(self, crs_id: str, program: str, lcp: str) -> None:
        self.add(
            "point_catalog",
            crs_id,
            program,
            lcp,
            1,
            CIP_CODES[program],
            "20101",
            "",
            "",
        )

    def log(
        self,
        student_id: str,
        ref_num: str,
        action: str,
        log_date: int | None,
        at: datetime = NOON,
    ) -> tuple:
        self.add(
            "class_log", next(self._numbers), ref_num, student_id, log_date, action, at
        )
        return self.rows["class_log"][-1]

    def enroll(
        self,
        student_id: str,
        crs_id: str,
        on: int = 20160815,
        term: str = "20171",
        grade: str = "",
        graded_on: str = "",
    ) -> None:
        ref_num = f"{next(self._numbers):08d}"
        self.add(
            "class_enrollments",
            student_id,
            crs_id,
            term,
            ref_num,
            "",
            graded_on,
            grade,
            "A",
        )
        self.log(student_id, ref_num, "A", on)

    def passes(
        self, student_id: str, crs_id: str, on: str = "20161209", term: str = "20171"
    ) -> None:
        self.enroll(student_id, crs_id, term=term, grade="P", graded_on=on)

    def sits(
        self, student_id: str, skill: str, on: int, score: float, keyed: datetime = NOON
    ) -> None:
        test_type, form = ("CASA", f"81{skill}") if skill in "RL" else ("TABE", "9M")
        self.add(
            "subtests",
            student_id,
            test_type,
            form,
            Decimal(str(score)),
            str(on),
            skill,
            keyed,
        )

    def reported_class(
        self, student_id: str, term: str, ics_num: str, level: str = "B"
    ) -> None:
        self.add("reported_classes", student_id, self.state_term(term), ics_num, level)

    def reported_point(
        self,
        student_id: str,
        term: str,
        program: str,
        lcp: str,
        submission: str | None = "E",
    ) -> None:
        term_code = self.state_term(term)
        self.add(
            "reported_points",
            student_id,
            term_code,
            CIP_CODES[program],
            lcp,
            submission,
        )

    def point_file(self, file_id: int, *lines: str, at: datetime = NOON) -> None:
        for line_no, text in enumerate((HEADER, *lines), start=1):
            self.add("import_lines", file_id, line_no, at, text)
