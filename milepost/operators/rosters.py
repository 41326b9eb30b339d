"""Replay the registration log. Entries are applied in order of day, then log ID."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, struct, when

from milepost.operators.enrollments import SEAT_KEY
from milepost.rules import ADD


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the day, log ID and action of the latest dated entry per student and section."""
    return (
        entries.filter(col("log_day").isNotNull())
        .groupBy(*SEAT_KEY)
        .agg(F.max(struct("log_day", "log_id", "action")).alias("last"))
        .select(*SEAT_KEY, "last.*")
    )


def compute_daily_headcounts(entries: DataFrame) -> DataFrame:
    """Compute arrivals, departures and the running headcount per section and day with an entry.

    Entries are aggregated to one state per seat and day, then to one row per section and day,
    so both windows are bounded by the calendar regardless of section size.
    """
    last_add_id = F.max(when(col("action") == ADD, col("log_id")))
    is_enrolled = col("inside")
    was_enrolled = col("was_inside")
    seat_window = Window.partitionBy(*SEAT_KEY).orderBy("log_day")
    section_window = Window.partitionBy("ref_num").orderBy("log_day")
    return (
        entries.filter(col("log_day").isNotNull())
        .groupBy(*SEAT_KEY, "log_day")
        .agg(last_add_id.eqNullSafe(F.max("log_id")).alias("inside"))
        .withColumn("was_inside", lag("inside", default=False).over(seat_window))
        .groupBy("ref_num", "log_day")
        .agg(
            count_if(is_enrolled & ~was_enrolled).alias("joined"),
            count_if(was_enrolled & ~is_enrolled).alias("departed"),
        )
        .withColumn(
            "headcount", F.sum(col("joined") - col("departed")).over(section_window)
        )
    )
