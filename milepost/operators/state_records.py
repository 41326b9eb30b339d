"""Build state reporting records in a common schema.

Each record type populates its own columns and leaves the rest null. The contents of each type
reflect what the college's tables can support; they are not the state's published file layouts.
``entries`` is the number of source records aggregated into a record, after deduplication.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    greatest,
    isnull,
    lit,
    max_by,
    nullif,
    nvl,
    posexplode,
    rtrim,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from milepost.functions.dates import date_from_text
from milepost.functions.terms import is_valid_term, next_term, state_code
from milepost.functions.text import recode
from milepost.operators.enrollments import SEAT_KEY, entry_levels, stage_of
from milepost.operators.joins import effective_dated_join, is_effective_in
from milepost.operators.skills import filter_scored_tests
from milepost.rules import CIP_CODES, RecordType
from milepost.sources.calendar import Calendar, Term

STUDENT_TERM_KEY = ["stdnt_id", "term"]

# The columns that follow record_type, stdnt_id, term and state_code in every record.
_DETAIL_COLUMN_TYPES = {
    "student_type": "string",
    "birth_date": "date",
    "sex": "string",
    "residency": "string",
    "crs_id": "string",
    "ref_num": "string",
    "class_id": "string",
    "ics_num": "string",
    "developmental": "boolean",
    "educator_preparation": "boolean",
    "level": "string",
    "grade": "string",
    "program": "string",
    "cip_cd": "string",
    "lcp": "string",
    "test_type": "string",
    "subtest": "string",
    "score": "decimal(8,3)",
    "method": "string",
    "hours": "decimal(15,1)",
    "cert_cd": "string",
    "result": "string",
    "fund_cd": "string",
    "amount": "decimal(19,2)",
    "classes": "bigint",
    "entries": "bigint",
    "from_date": "date",
    "to_date": "date",
}

# Source columns for the listing's code, detail and quantity, by record type.
_LISTING_COLUMNS = {
    RecordType.STUDENT: ("sex", "residency", None),
    RecordType.TEST_SCORE: ("test_type", "subtest", "score"),
    RecordType.ACCELERATION: ("crs_id", "method", "hours"),
    RecordType.PROGRAM: ("ics_num", None, "classes"),
    RecordType.POINT: ("cip_cd", "lcp", "entries"),
    RecordType.EXAM: ("cert_cd", "result", "entries"),
    RecordType.FINANCIAL_AID: ("fund_cd", "term", "amount"),
    RecordType.FUNDED_CERTIFICATION: ("cert_cd", "result", "entries"),
}

# Instruction category prefixes for developmental education and educator preparation.
_DEVELOPMENTAL_ICS = "131"
_EDUCATOR_PREPARATION_ICS = "150"
_PASSED, _FUNDED = "P", "Y"

NO_LEVEL = "X"
NEW = "new"
CONTINUING = "continuing"
RETURNING = "returning"
NOT_ENROLLED = "not_enrolled"


def union_records(dfs_by_type: Mapping[RecordType, DataFrame]) -> DataFrame:
    """Cast the rows of each record type to the common schema and union them."""
    aligned_dfs = (
        df.selectExpr(
            f"{record_type.value} AS record_type",
            *STUDENT_TERM_KEY,
            *(
                f"CAST({name if name in df.columns else 'NULL'} AS {dtype}) AS {name}"
                for name, dtype in _DETAIL_COLUMN_TYPES.items()
            ),
        )
        for record_type, df in dfs_by_type.items()
    )
    return reduce(DataFrame.union, aligned_dfs).select(
        "record_type",
        *STUDENT_TERM_KEY,
        state_code(col("term")).alias("state_code"),
        *_DETAIL_COLUMN_TYPES,
    )


def collect_terms(df: DataFrame) -> DataFrame:
    """Return one row of sorted, distinct, valid ``terms``. The term format allows under 27,000."""
    valid_terms = df.select("term").distinct().filter(is_valid_term(col("term")))
    return valid_terms.agg(sort_array(collect_list("term")).alias("terms"))


def build_term_parameters(df: DataFrame, calendar: Calendar) -> DataFrame:
    """Number the valid terms in ``df`` in order, and add their codes and any calendar dates."""
    numbered = collect_terms(df).select(posexplode("terms").alias("index", "term"))
    term_codes = numbered.select(
        "term",
        (col("index") + 1).alias("term_no"),
        state_code(col("term")).alias("state_code"),
        next_term(col("term")).alias("next_term"),
    )
    return (
        term_codes.join(
            calendar.lookup("term", "begin_date", "end_date"), "term", "left"
        )
        .join(
            calendar.lookup(next_term="term", next_begin_date="begin_date"),
            "next_term",
            "left",
        )
        .select(*term_codes.columns, "begin_date", "end_date", "next_begin_date")
    )


def class_rows(
    classes: DataFrame, registrations: DataFrame, course_versions: DataFrame, term: Term
) -> DataFrame:
    """Return one row per seat with its entry date, last attendance date and latest grade.

    The category comes from the latest effective course version. ``is_late`` flags seats that were
    first added on or after the next term's start date.
    """
    seats = (
        effective_dated_join(classes, course_versions, ["crs_id"], "left")
        .groupBy(*SEAT_KEY, "crs_id", "term")
        .agg(
            F.max(struct("eff_trm", "ics_num"))["ics_num"].alias("ics_num"),
            nullif(F.max(struct("grade_date", "grade"))["grade"], lit("")).alias(
                "grade"
            ),
            F.max("last_att_date").alias("to_date"),
        )
    )
    return seats.join(registrations, SEAT_KEY, "left").select(
        *seats.columns,
        greatest("reg_date", lit(term.begin_date)).alias("from_date"),
        nvl(col("first_add_date") >= term.next_begin_date, lit(False)).alias("is_late"),
    )


def _summarize_classes(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*STUDENT_TERM_KEY, *keys).agg(
        count("ref_num").alias("classes"),
        F.min("from_date").alias("from_date"),
        F.max("to_date").alias("to_date"),
    )


def build_student_list(records: DataFrame) -> DataFrame:
    """Return class count and date range per student with a class, acceleration or point record."""
    return _summarize_classes(
        filter_by_record_type(
            records, RecordType.CLASS, RecordType.ACCELERATION, RecordType.POINT
        )
    )


def build_program_rows(class_records: DataFrame) -> DataFrame:
    """Summarize classes per student and instruction category, adding the program and its CIP."""
    return (
        _summarize_classes(class_records, "ics_num")
        .withColumn("program", stage_of(col("ics_num")))
        .withColumn("cip_cd", recode(col("program"), CIP_CODES))
    )


def build_acceleration_rows(credits: DataFrame, term: Term) -> DataFrame:
    """Sum the hours posted in ``[begin_date, next_begin_date)`` per student, course and method.

    Hours that cancel out are reported as zero. Postings without a valid date are excluded.
    """
    posted_date = date_from_text("posted_dt")
    return (
        credits.filter(
            (posted_date >= term.begin_date) & (posted_date < term.next_begin_date)
        )
        .distinct()
        .groupBy("stdnt_id", lit(term.term).alias("term"), "crs_id", "method")
        .agg(zeroifnull(F.sum("hours")).alias("hours"), count("*").alias("entries"))
    )


def build_exam_rows(certifications: DataFrame, term: Term) -> DataFrame:
    """Count the term's certification exam attempts per student, certificate and result."""
    attempts = certifications.filter(col("term") == term.term).distinct()
    return attempts.groupBy(*STUDENT_TERM_KEY, "cert_cd", "result").agg(
        count("*").alias("entries")
    )


def build_funded_certification_rows(certifications: DataFrame, term: Term) -> DataFrame:
    """Apply ``build_exam_rows`` to the attempts that are both passed and funded."""
    is_funded_pass = (col("result") == _PASSED) & (col("funded") == _FUNDED)
    return build_exam_rows(certifications.filter(is_funded_pass), term)


def build_aid_rows(financial_aid: DataFrame) -> DataFrame:
    """Sum aid per student and fund for every valid term, keeping zero and negative totals."""
    return (
        financial_aid.filter(is_valid_term(col("term")))
        .distinct()
        .groupBy(*STUDENT_TERM_KEY, "fund_cd")
        .agg(zeroifnull(F.sum("amount")).alias("amount"), count("*").alias("entries"))
    )


def build_point_rows(points: DataFrame, term: Term) -> DataFrame:
    """Return the term's distinct recalculated points, trimmed and dated to the term's last day.

    The import groups English, L9 and LE points under a single CIP code. If ``points`` still has a
    ``program`` column, each program's own CIP code is used instead.
    """
    cip_cd = (
        recode(col("program"), CIP_CODES)
        if "program" in points.columns
        else col("cip_cd")
    )
    program_by_cip = {cip: program for program, cip in CIP_CODES.items()}
    return (
        points.filter(rtrim("trm_yr_rptd") == term.term)
        .groupBy(
            rtrim("stdnt_id").alias("stdnt_id"),
            cip_cd.alias("cip_cd"),
            rtrim("comp_point_id").alias("lcp"),
        )
        .agg(count("*").alias("entries"))
        .withColumns(
            {
                "program": recode(col("cip_cd"), program_by_cip),
                "term": lit(term.term),
                "to_date": lit(term.end_date),
            }
        )
    )


def build_score_rows(tests: DataFrame, students: DataFrame, term: Term) -> DataFrame:
    """Return the latest score before the next term, per listed student, test type and subtest.

    Same-day ties are broken by highest score.
    """
    return (
        filter_scored_tests(tests)
        .filter(col("test_date") < term.next_begin_date)
        .groupBy("stdnt_id", "test_type", "subtest")
        .agg(F.max(struct(col("test_date").alias("to_date"), "score")).alias("latest"))
        .select("stdnt_id", "test_type", "subtest", "latest.*")
        .join(students.select(*STUDENT_TERM_KEY), "stdnt_id")
    )


def with_entry_levels(
    class_records: DataFrame, point_catalog: DataFrame, term: Term
) -> DataFrame:
    """Set ``level`` to the course's lowest entry level in the term, defaulting to ``NO_LEVEL``."""
    levels = (
        entry_levels(point_catalog)
        .filter(is_effective_in(lit(term.term)) & (col("level") != ""))
        .groupBy("crs_id")
        .agg(F.min("level").alias("level"))
    )
    return (
        class_records.drop("level")
        .join(levels, "crs_id", "left")
        .fillna({"level": NO_LEVEL})
    )


def build_student_rows(student_terms: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each student's birth date, sex and residency as of the term, if known.

    Uses the latest profile effective in or before the term, with ties broken by highest profile ID.
    Profiles are first deduplicated to one per term, which bounds the size of each student's array.
    """
    dob = date_from_text("birth_dt").alias("birth_date")
    versions = (
        profiles.filter(is_valid_term(col("eff_trm")))
        .groupBy("stdnt_id", "eff_trm")
        .agg(
            max_by(struct("eff_trm", dob, "sex", "residency"), "profile_id").alias(
                "version"
            )
        )
        .groupBy("stdnt_id")
        .agg(collect_list("version").alias("versions"))
    )
    effective_profile = array_max(
        F.filter("versions", lambda v: v.eff_trm <= col("term"))
    )
    return (
        student_terms.join(versions, "stdnt_id", "left")
        .withColumn("profile", effective_profile)
        .select(
            *student_terms.columns,
            "profile.birth_date",
            "profile.sex",
            "profile.residency",
        )
    )


def summarize_student_aid(aid: DataFrame, active_classes: DataFrame) -> DataFrame:
    """Compute ``entries``, ``amount`` and ``classes`` for each student and term with aid.

    ``aid`` is the output of ``build_aid_rows``.
    """
    seats = active_classes.select(*STUDENT_TERM_KEY, "crs_id", "ref_num").distinct()
    return (
        aid.select(*STUDENT_TERM_KEY, "amount")
        .unionByName(seats, allowMissingColumns=True)
        .groupBy(*STUDENT_TERM_KEY)
        .agg(
            count("ref_num").alias("classes"),
            count("amount").alias("entries"),
            F.sum("amount").cast(_DETAIL_COLUMN_TYPES["amount"]).alias("amount"),
        )
        .filter(col("entries") > 0)
    )


def with_student_types(records: DataFrame, active_classes: DataFrame) -> DataFrame:
    """Set each record's student type, as of the record's term.

    A student is new in their first term with an active class, continuing if also enrolled in the
    previous term, and returning after a gap. The term format bounds each student's set of terms.
    """
    history = (
        active_classes.filter(is_valid_term(col("term")))
        .groupBy("stdnt_id")
        .agg(collect_set("term").alias("terms"))
    )
    term = col("term")
    previous_term = array_max(F.filter("terms", lambda t: t < term))
    student_type = (
        when(~nvl(array_contains("terms", term), lit(False)), NOT_ENROLLED)
        .when(isnull("previous"), NEW)
        .when(next_term(col("previous")) == term, CONTINUING)
        .otherwise(RETURNING)
    )
    return (
        records.join(history, "stdnt_id", "left")
        .withColumn("previous", previous_term)
        .withColumn("student_type", student_type)
        .select(records.columns)
    )


def with_class_updates(records: DataFrame) -> DataFrame:
    """Add a class ID that is unique across terms, and developmental and educator-prep flags."""
    category = col("ics_num")
    return records.withColumns(
        {
            "class_id": concat("term", lit("-"), "crs_id", lit("-"), "ref_num"),
            "developmental": category.startswith(_DEVELOPMENTAL_ICS),
            "educator_preparation": category.startswith(_EDUCATOR_PREPARATION_ICS),
        }
    )


def filter_by_record_type(records: DataFrame, *record_types: RecordType) -> DataFrame:
    """Return the records of the given types."""
    return records.filter(col("record_type").isin(*(t.value for t in record_types)))


def build_record_listing(records: DataFrame) -> DataFrame:
    """Summarize each non-class record as a ``code``, ``detail`` and ``quantity``."""

    def build_column(index: int, name: str, dtype: str) -> Column:
        sources = {t.value: columns[index] for t, columns in _LISTING_COLUMNS.items()}
        values = {t: col(source).cast(dtype) for t, source in sources.items() if source}
        return recode(col("record_type"), values).alias(name)

    return filter_by_record_type(records, *_LISTING_COLUMNS).select(
        "record_type",
        "stdnt_id",
        build_column(0, "code", "string"),
        build_column(1, "detail", "string"),
        build_column(2, "quantity", "decimal(18,3)"),
        "student_type",
    )
