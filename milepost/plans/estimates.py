"""Approximate aggregations that use mergeable sketches instead of exact counts and sorts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    rtrim,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    year,
)

from milepost.errors import InvalidRequestError
from milepost.operators.totals import count_with_totals
from milepost.plans.score_reports import daily_skill_scores
from milepost.rules import ADULT_EDUCATION_ICS
from milepost.sources.outputs import Location, Outputs
from milepost.sources.records import Source, open_source
from milepost.sources.scratch import materialize

# Log2 of the sketch sizes, giving standard errors of about 0.8% and 0.55%.
_HEADCOUNT_PRECISION = 14
_OVERLAP_PRECISION = 15

# The maximum relative rank error of a percentile is 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000
_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# Counters per possible heavy hitter. Limits the count error to a third of the threshold.
_TRACKED_PER_HEAVY_KEY = 8
_MAX_TRACKED = 1_000_000
# Sketches are merged in two stages, so the final task receives at most this many.
_SKETCH_MERGE_PARTITIONS = 512

# Columns monitored for hot keys, as (name, table, column).
_MONITORED_KEYS = (
    ("log_student", "class_log", "stdnt_id"),
    ("test_student", "subtests", "student_id"),
    ("class_course", "class_enrollments", "crs_id"),
)


def approx_student_headcounts(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    terms: Sequence[str] = (),
) -> DataFrame:
    """Estimate distinct student counts per reporting year and category, with totals.

    ``headcount_sketches`` stores a HyperLogLog sketch per term and category. If ``terms`` is given,
    only those terms are refreshed; the totals still cover every stored term.
    """
    reader = open_source(spark, source)
    terms_to_refresh = list(terms or reader.calendar.terms)
    sketches = (
        reader.reported_classes(terms=terms_to_refresh)
        .filter(col("ics_num") != "")
        .groupBy("term", "state_year", "ics_num")
        .agg(
            count("*").alias("class_rows"),
            hll_sketch_agg("stdnt_id", _HEADCOUNT_PRECISION).alias("sketch"),
        )
    )
    table = Outputs(spark, output).table("headcount_sketches")
    if table.exists():
        sketches = sketches.unionByName(
            table.read().filter(~col("term").isin(*terms_to_refresh))
        )

    merged_sketch = hll_union_agg("sketch")
    # Force a merge with a self-union: an unmerged sketch's estimate depends on input order.
    student_count = hll_sketch_estimate(hll_union(merged_sketch, merged_sketch))
    dimensions = {"state_year": "year", "ics_num": "ics"}
    return count_with_totals(
        table.replace(sketches),
        dimensions,
        class_rows=F.sum("class_rows"),
        students=student_count,
    )


def approx_score_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the range and approximate percentiles of daily scores per skill and calendar year."""
    estimates = percentile_approx(
        "score", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        daily_skill_scores(spark, source)
        .groupBy("skill", year("test_date").alias("test_year"))
        .agg(
            count("*").alias("n"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            *(estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)),
        )
    )


def approx_heavy_keys(
    spark: SparkSession, source: Source, one_in: int = 1_000
) -> DataFrame:
    """Find heavy hitters: students and courses with at least ``1 / one_in`` of a table's rows.

    Each table is scanned once. Each task builds a frequent-items sketch whose size depends only on
    ``one_in``, and only sketches are shuffled. Counts are never underestimated, so there are no
    false negatives, and are overestimated by less than half the threshold.
    """
    if not 1 <= one_in <= _MAX_TRACKED // _TRACKED_PER_HEAVY_KEY:
        raise InvalidRequestError(
            f"one_in must be from 1 to {_MAX_TRACKED // _TRACKED_PER_HEAVY_KEY}"
        )
    reader = open_source(spark, source)
    max_items_tracked = _TRACKED_PER_HEAVY_KEY * one_in

    def find_heavy_keys(name: str, table: str, column: str) -> DataFrame:
        sketch = expr(f"approx_top_k_accumulate(key, {max_items_tracked})")
        merged_sketch = expr(f"approx_top_k_combine(sketch, {max_items_tracked})")
        frequent_items = expr(f"approx_top_k_estimate(sketch, {max_items_tracked})")
        merge_bucket = spark_partition_id() % _SKETCH_MERGE_PARTITIONS
        return (
            reader.raw(table)
            .select(merge_bucket.alias("merger"), rtrim(column).alias("key"))
            .groupBy("merger")
            .agg(sketch.alias("sketch"), count("*").alias("total_rows"))
            .groupBy(lit(name).alias("source"))
            .agg(merged_sketch.alias("sketch"), F.sum("total_rows").alias("total_rows"))
            .select(
                "source",
                inline(frequent_items).alias("key_value", "est_rows"),
                "total_rows",
            )
            .filter(col("est_rows") * one_in >= col("total_rows"))
        )

    return reduce(
        DataFrame.unionByName, (find_heavy_keys(*spec) for spec in _MONITORED_KEYS)
    )


def approx_year_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate union and intersection counts of adult-education students per reporting-year pair.

    Each year is aggregated into one theta sketch, so the self-join is on sketches, not students.
    """
    reader = open_source(spark, source)
    years = sorted({term.reporting_year for term in reader.calendar.terms.values()})
    sketches = materialize(
        reader.reported_classes(ADULT_EDUCATION_ICS)
        .groupBy("reporting_year")
        .agg(theta_sketch_agg("stdnt_id", _OVERLAP_PRECISION))
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", _OVERLAP_PRECISION))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return (
        sketches.toDF("year_a", "a")
        .withColumn("year_b", explode(lit(years)))
        .filter(col("year_a") < col("year_b"))
        .join(sketches.toDF("year_b", "b"), "year_b")
        .withColumn("in_either", union_size)
        .select(
            "year_a",
            "year_b",
            "in_either",
            least(intersection_size, "in_either").alias("in_both"),
        )
    )
