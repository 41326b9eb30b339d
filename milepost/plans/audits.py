"""Audits that reconcile the college's tables with each other and with state submissions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    row_number,
    sha2,
    when,
)

from milepost.functions.terms import min_term, latest
from milepost.functions.text import ascii_upper
from milepost.operators.enrollments import SEAT_KEY, entry_levels
from milepost.operators.held_points import POINT, filter_valid_claims
from milepost.operators.joins import broadcast_if_small, effective_dated_join
from milepost.operators.rosters import get_latest_entries
from milepost.rules import (
    ACTIVE,
    ADD,
    ADULT_EDUCATION_ICS,
    CIP_CODES,
    ESOL_ICS,
    ROSTER_ACTIONS,
    SUBJECT_TEST,
    WITHDRAW,
    RecordType,
)
from milepost.sources import staging
from milepost.sources.records import Source, open_source


def form_range_check(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each distinct ABE score against the score range of its test form."""
    reader = open_source(spark, source)
    form_ranges = broadcast_if_small(
        reader.lookup("form_ranges")
        .dropna(subset=["lower_range", "upper_range"])
        .withColumn("form", ascii_upper("form"))
    )
    score = col("score")
    status = (
        when(score.isNull() | (score <= 0), "no_score")
        .when(count("lower_range") == 0, "no_range")
        .when(
            bool_or(score.between(col("lower_range"), col("upper_range"))), "in_range"
        )
        .otherwise("out_of_range")
    )
    return (
        reader.tests([SUBJECT_TEST])
        .withColumn("form", ascii_upper("form"))
        .join(form_ranges, ["form", "subtest"], "left")
        .groupBy("stdnt_id", "form", "subtest", "test_date", "score")
        .agg(status.alias("status"))
    )


def course_version_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find missing or conflicting course versions and entry levels in terms with enrolments."""
    reader = open_source(spark, source)
    enrollment_counts = (
        reader.classes(active_only=True)
        .groupBy("crs_id", "term")
        .agg(count_distinct("stdnt_id").alias("students"))
    )
    versions = (
        reader.lookup("course_versions").distinct().withColumn("version", lit(True))
    )
    versions_and_levels = versions.unionByName(
        entry_levels(reader.lookup("point_catalog")), allowMissingColumns=True
    )
    problem = (
        when(col("versions") == 0, "no_version")
        .when(col("ics_values") > 1, "ics_conflict")
        .when(col("levels") > 1, "level_conflict")
        .when(col("english") & (col("levels") == 0), "no_level")
        .when(col("versions") > 1, "overlap")
    )
    return (
        effective_dated_join(enrollment_counts, versions_and_levels, ["crs_id"], "left")
        .groupBy("crs_id", "term", "students")
        .agg(
            count("version").alias("versions"),
            count_distinct("ics_num").alias("ics_values"),
            count_distinct("level").alias("levels"),
            bool_or(col("ics_num") == ESOL_ICS).alias("english"),
        )
        .withColumn("problem", problem)
        .filter(col("problem").isNotNull())
        .select(
            "crs_id", "term", "problem", "versions", "ics_values", "levels", "students"
        )
    )


def roster_log_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find enrolments that are active in either the class table or the replayed log, but not both.

    A withdrawal leaves the enrolment active; only a drop ends it.
    """
    reader = open_source(spark, source)
    seats = (
        reader.classes()
        .groupBy(*SEAT_KEY)
        .agg(count_if(col("trnsctn_ty") == ACTIVE).alias("active_rows"))
    )
    latest_log_entries = get_latest_entries(reader.log(ROSTER_ACTIONS))
    active_rows = col("active_rows")
    seat_state = when(active_rows > 0, "active").when(active_rows == 0, "inactive")
    is_active_in_log = col("last_action").isin(ADD, WITHDRAW).eqNullSafe(True)
    return (
        seats.join(latest_log_entries, SEAT_KEY, "full")
        .select(
            *SEAT_KEY,
            seat_state.otherwise("missing").alias("seat_state"),
            col("action").alias("last_action"),
            col("log_day").alias("last_date"),
        )
        .filter(is_active_in_log != (col("seat_state") == "active"))
    )


def submission_control_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Count submitted rows, distinct rows and students per record type and state term code."""
    reader = open_source(spark, source)
    terms = reader.calendar.lookup("state_term", "term", "reporting_year")

    def compute_totals(reports: DataFrame, record_type: RecordType) -> DataFrame:
        agg_exprs = {
            "row_count": F.sum("count"),
            "distinct_rows": count("*"),
            "students": count_distinct("stdnt_id"),
        }
        return (
            reports.groupBy(*reports.columns)
            .count()
            .groupBy("state_term")
            .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
            .join(terms, "state_term", "left")
            .select(
                lit(record_type.value).alias("record_type"), *terms.columns, *agg_exprs
            )
        )

    points = staging.reported_points(reader.raw("reported_points"))
    classes = staging.reported_classes(reader.raw("reported_classes"))
    return compute_totals(points, RecordType.POINT).unionByName(
        compute_totals(classes, RecordType.CLASS)
    )


def class_submission_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find mismatches between each student's enrolled and reported adult-education class counts."""
    reader = open_source(spark, source)
    key_cols = ["stdnt_id", "term", "ics_num"]
    classes = reader.classes(reader.calendar.terms, active_only=True)
    versions = reader.lookup("course_versions").filter(
        col("ics_num").isin(*ADULT_EDUCATION_ICS)
    )
    enrolled = (
        effective_dated_join(classes, versions, ["crs_id"])
        .select(*key_cols, "crs_id", "ref_num")
        .distinct()
        .select(*key_cols, lit(True).alias("held"))
    )
    reported = reader.reported_classes(ADULT_EDUCATION_ICS).select(
        *key_cols, lit(False).alias("held")
    )
    enrolled_count = col("enrolled")
    reported_count = col("reported")
    status = when(reported_count == 0, "unreported").when(
        enrolled_count == 0, "unsupported"
    )
    return (
        enrolled.unionByName(reported)
        .groupBy(*key_cols)
        .agg(
            count_if("held").alias("enrolled"), count_if(~col("held")).alias("reported")
        )
        .filter(enrolled_count != reported_count)
        .withColumn("status", status.otherwise("count_differs"))
    )


def repeated_point_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Find points claimed for the same student and programme in more than one term."""
    reports = open_source(spark, source).reported_points(CIP_CODES.values())
    return (
        filter_valid_claims(reports)
        .groupBy(*POINT)
        .agg(
            count_distinct("term").alias("terms"),
            min_term("term").alias("first_term"),
            latest("term").alias("last_term"),
            count("*").alias("report_rows"),
        )
        .filter(col("terms") > 1)
    )


def award_audit_sample(
    spark: SparkSession, source: Source, sample_size: int = 25
) -> DataFrame:
    """Return a sample of claims, stratified by term and programme, that an auditor can reproduce.

    Claims are ranked by ``ticket``, the SHA-256 of ``term|cip_cd|stdnt_id|lcp``, and the lowest
    hashes are selected. Spark applies the limit within each partition before the shuffle, so no
    single task receives an entire stratum.
    """
    reports = open_source(spark, source).reported_points(CIP_CODES.values())
    strata_cols = ["term", "cip_cd"]
    claims = (
        filter_valid_claims(reports).select(*strata_cols, "stdnt_id", "lcp").distinct()
    )
    sample_window = Window.partitionBy(*strata_cols).orderBy("ticket", "stdnt_id")
    return (
        claims.withColumn("ticket", sha2(concat_ws("|", *claims.columns), 256))
        .withColumn("draw_no", row_number().over(sample_window))
        .filter(col("draw_no") <= sample_size)
        .join(claims.groupBy(*strata_cols).agg(count("*").alias("claims")), strata_cols)
        .select(*strata_cols, "draw_no", "stdnt_id", "lcp", "claims")
    )
