"""Derive ESOL and ABE enrolments from class seats and the registration log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when

from milepost.functions.text import fully_matches, recode
from milepost.operators.joins import effective_dated_join
from milepost.rules import (
    ABE,
    ABE_ICS,
    AHS,
    AHS_ICS,
    ESOL,
    ESOL_ICS,
    ESOL_LEVELS,
    EXCLUDED_ESOL_LEVELS,
    SUBJECTS,
)

SEAT_KEY = ["stdnt_id", "ref_num"]

# Stages of study, in the usual order of progression.
OTHER_STUDY = "OTHER"
STAGES = (ESOL, ABE, AHS, OTHER_STUDY)

_ENTRY_LEVEL_TYPE = "AF"


def program_of(ics_num: Column) -> Column:
    """Map an instruction category to ESOL or ABE, or to null if it belongs to neither."""
    return when(ics_num == ESOL_ICS, ESOL).when(ics_num.isin(*ABE_ICS), ABE)


def stage_of(ics_num: Column) -> Column:
    """Map a category to ``STAGES``: like ``program_of``, with AHS separate and a default stage."""
    return coalesce(
        when(ics_num == AHS_ICS, AHS), program_of(ics_num), lit(OTHER_STUDY)
    )


def registration_dates(add_events: DataFrame) -> DataFrame:
    """Aggregate dated add events per student and section: latest date, earliest date and count."""
    return (
        add_events.filter(col("log_day").isNotNull())
        .groupBy(*SEAT_KEY)
        .agg(
            F.max("log_day").alias("reg_date"),
            F.min("log_day").alias("first_add_date"),
            count_distinct("log_id").alias("adds"),
        )
    )


def join_course_versions(classes: DataFrame, course_versions: DataFrame) -> DataFrame:
    """Join each class to every course version effective in its term, and deduplicate."""
    return (
        effective_dated_join(classes, course_versions, ["crs_id"])
        .select(
            "stdnt_id",
            "crs_id",
            "term",
            "ref_num",
            col("eff_trm").alias("version_from"),
            col("end_trm").alias("version_to"),
            "ics_num",
        )
        .distinct()
    )


def entry_levels(point_catalog: DataFrame) -> DataFrame:
    """Return effective-dated course entry levels: crs_id, eff_trm, end_trm and a non-null level."""
    return (
        point_catalog.filter(col("comp_point_ty") == _ENTRY_LEVEL_TYPE)
        .select(
            "crs_id",
            "eff_trm",
            "end_trm",
            col("initial_functioning_level").alias("level"),
        )
        .filter(col("level").isNotNull())
    )


def esol_placements(point_catalog: DataFrame) -> DataFrame:
    """Return effective-dated ESOL course levels and bands. Unknown levels get the lowest band."""
    band_by_level = {level: band for band, level in enumerate(ESOL_LEVELS)}
    levels = entry_levels(point_catalog).filter(
        ~col("level").isin(*EXCLUDED_ESOL_LEVELS)
    )
    return levels.withColumns(
        {
            "program": lit(ESOL),
            "subject": lit(None).cast("string"),
            "band": recode(col("level"), band_by_level, default=0),
        }
    )


def abe_placements(course_subjects: DataFrame) -> DataFrame:
    """Return the subject, level and band of ABE courses, effective in all terms."""
    level = col("init_func_level")
    return course_subjects.select(
        "crs_id",
        lit("").alias("eff_trm"),
        lit("").alias("end_trm"),
        level.alias("level"),
        lit(ABE).alias("program"),
        "subject",
        when(fully_matches(level, r"\d{1,9}"), level.try_cast("int") - 1).alias("band"),
    )


def program_enrollments(
    classes: DataFrame,
    registrations: DataFrame,
    course_versions: DataFrame,
    placements: DataFrame,
) -> DataFrame:
    """Return the distinct registered classes in the programmes covered by ``placements``.

    A class belongs to a programme if its course has both a placement and a version in that
    programme in the class's term. ``strand`` is the category its points count towards: ESOL or the
    subject, or null for a subject without points. Both sides are deduplicated before the join, so
    duplicate seats and log entries cannot cause fan-out.
    """
    versions = course_versions.withColumn("program", program_of(col("ics_num")))
    class_placements = effective_dated_join(classes, placements, ["crs_id"]).select(
        *SEAT_KEY,
        "program",
        "crs_id",
        "term",
        "last_att_date",
        "subject",
        "level",
        "band"
    )
    subject = col("subject")
    strand = when(col("program") == ESOL, ESOL).when(subject.isin(*SUBJECTS), subject)
    return (
        effective_dated_join(
            class_placements, versions, ["crs_id", "program"], "left_semi"
        )
        .distinct()
        .join(registrations.select(*SEAT_KEY, "reg_date"), SEAT_KEY)
        .withColumn("strand", strand)
    )
