"""Stop-out prediction and student segmentation for advisers, based on enrolment history."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    lit,
    log,
    stddev_pop,
)

from milepost.functions.terms import season
from milepost.models.classifier import predict_outcome
from milepost.operators.completions import seat_results
from milepost.operators.joins import broadcast_if_small
from milepost.rules import DEFAULT_RUN_TERM
from milepost.sources.outputs import Location, Outputs
from milepost.sources.records import Source, open_source
from milepost.sources.scratch import materialize

_BEHAVIOR_FEATURES = ["terms", "seats_per_term", "drop_share", "pass_share"]

# K-means is restarted with the next seed while the fraction of unexplained variance exceeds this.
_MAX_ACCEPTED_SPREAD = 0.4
_MAX_KMEANS_RUNS = 3
_PROFILES_PER_PARTITION = 100_000


def stop_out_model(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    first_scored_term: str = DEFAULT_RUN_TERM,
) -> DataFrame:
    """Predict the probability that a student with an active class in a term has none in the next.

    The model is trained on terms before ``first_scored_term``, and features use only the student's
    classes up to the term. The latest term with classes has no label yet and is excluded.
    """
    records = open_source(spark, source)
    flag_cols = ("active", "dropped", "graded", "passed")
    student_terms = materialize(
        seat_results(records.classes(), records.lookup("code_values"))
        .join(records.calendar.lookup("term", "term_no"), "term")
        .groupBy("stdnt_id", "term", "term_no")
        .agg(
            count("*").alias("seats"),
            *(count_if(name).alias(name) for name in flag_cols),
        )
        .filter(col("active") > 0)
    )
    history_window = Window.partitionBy("stdnt_id").orderBy("term_no")
    term_no = col("term_no")
    examples = student_terms.withColumns(
        {
            "stopped_out": ~lead(term_no).over(history_window).eqNullSafe(term_no + 1),
            "continuing": lag(term_no).over(history_window).eqNullSafe(term_no - 1),
            "terms": count("*").over(history_window),
            "terms_since_entry": term_no - F.min(term_no).over(history_window) + 1,
            **{
                f"all_{name}": F.sum(name).over(history_window)
                for name in ("seats", *flag_cols)
            },
        }
    ).filter(term_no < student_terms.select(F.max(term_no)).scalar())

    def smoothed_pass_rate(passed_col: str, graded_col: str) -> Column:
        return (col(passed_col) + 0.5) / (col(graded_col) + 1)

    features = {
        "spring": season(col("term")) == 2,
        "summer": season(col("term")) == 3,
        "log_seats": log("active"),
        "pass_share": smoothed_pass_rate("passed", "graded"),
        "passed_nothing": col("passed") == 0,
        "drop_share": col("dropped") / col("seats"),
        "log_terms": log("terms"),
        "continuing": col("continuing"),
        "share_of_terms_attended": col("terms") / col("terms_since_entry"),
        "overall_pass_share": smoothed_pass_rate("all_passed", "all_graded"),
        "overall_drop_share": col("all_dropped") / col("all_seats"),
    }
    key_cols = ["stdnt_id", "term"]
    outputs = Outputs(spark, output)
    return predict_outcome(
        examples,
        key_cols,
        "stopped_out",
        features,
        first_scored_term,
        outputs,
        "stop_out",
    )


def student_segments(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    segments: int = 6,
    seed: int = 1,
) -> DataFrame:
    """Cluster students by terms attended, seats per term, drop rate and pass rate.

    Students with identical features form one weighted profile, so k-means runs on far fewer rows
    than there are students. Overwrites ``segment_summary`` with segment sizes and feature means.
    """
    records = open_source(spark, source)
    seats = count("*")
    terms = count_distinct("term")
    students = materialize(
        seat_results(records.classes(), records.lookup("code_values"))
        .groupBy("stdnt_id")
        .agg(
            terms.alias("terms"),
            (seats / terms).alias("seats_per_term"),
            (count_if("dropped") / seats).alias("drop_share"),
            (count_if("passed") / seats).alias("pass_share"),
        )
    )
    profiles = _cluster_profiles(students, segments, seed)
    segmented = students.join(broadcast_if_small(profiles), _BEHAVIOR_FEATURES)
    summary = segmented.groupBy("segment").agg(
        count("*").alias("students"),
        *(avg(name).alias(name) for name in _BEHAVIOR_FEATURES),
    )
    Outputs(spark, output).table("segment_summary").replace(summary)
    return segmented.select("stdnt_id", *_BEHAVIOR_FEATURES, "segment")


def _cluster_profiles(students: DataFrame, segments: int, seed: int) -> DataFrame:
    """Assign a ``segment`` to each distinct combination of feature values.

    Features are scaled to unit variance. They are not centred, as that would not affect distances.
    """
    student_count, profile_count, *stddevs = students.agg(
        count("*"),
        count_distinct(*_BEHAVIOR_FEATURES),
        *(stddev_pop(name) for name in _BEHAVIOR_FEATURES),
    ).first()
    if profile_count < 2:
        return (
            students.select(*_BEHAVIOR_FEATURES)
            .distinct()
            .withColumn("segment", lit(0))
        )

    # A standard deviation's last digits depend on summation order, and k-means samples its initial
    # centres per partition. Round and fix the partitioning so the result depends only on the seed.
    stddevs = {
        name: round(stddev, 9) for name, stddev in zip(_BEHAVIOR_FEATURES, stddevs)
    }
    scaled = [col(name) / stddev for name, stddev in stddevs.items() if stddev]
    profiles = materialize(
        students.groupBy(*_BEHAVIOR_FEATURES)
        .count()
        .repartition(profile_count // _PROFILES_PER_PARTITION + 1, *_BEHAVIOR_FEATURES)
        .sortWithinPartitions(*_BEHAVIOR_FEATURES)
    ).withColumn("features", array_to_vector(array(*scaled)))

    def evaluate(model: KMeansModel) -> tuple[int, float]:
        """Return the number of empty clusters and the fraction of unexplained variance."""
        summary = model.summary
        return summary.clusterSizes.count(
            0
        ), summary.trainingCost / student_count / len(scaled)

    models: list[KMeansModel] = []
    for attempt in range(_MAX_KMEANS_RUNS):
        kmeans = KMeans(k=segments, seed=seed + attempt, tol=0.01, weightCol="count")
        models.append(kmeans.setPredictionCol("segment").fit(profiles))
        if evaluate(models[-1]) <= (0, _MAX_ACCEPTED_SPREAD):
            break
    return (
        min(models, key=evaluate)
        .transform(profiles)
        .select(*_BEHAVIOR_FEATURES, "segment")
    )
