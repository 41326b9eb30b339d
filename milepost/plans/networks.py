"""Graph analyses of course progression and of students connected through shared sections."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    lead,
    monotonically_increasing_id,
    when,
)

from milepost.operators.graphs import connected_components, shortest_paths
from milepost.sources.records import Source, open_source
from milepost.sources.scratch import materialize


def course_path_lengths(
    spark: SparkSession, source: Source, one_in: int = 20
) -> DataFrame:
    """Return all-pairs shortest path lengths, in terms, over common course transitions.

    Course A has an edge to course B if at least ``1 / one_in`` of A's students take B in the next
    term. To avoid a self-join on enrollments, each student's term is aggregated to a set of courses,
    bounded by the catalog size, and successor sets are merged per student and course.
    """
    reader = open_source(spark, source)
    student_window = Window.partitionBy("stdnt_id").orderBy("term_no")
    attends_next_term = lead("term_no").over(student_window) == col("term_no") + 1
    # Add a self-loop so one aggregation counts both a course's students and its transitions.
    successors = array_union(flatten(collect_list("following")), array("start"))
    edges = (
        reader.classes(active_only=True)
        .join(reader.calendar.lookup("term", "term_no"), "term")
        .groupBy("stdnt_id", "term_no")
        .agg(collect_set("crs_id").alias("courses"))
        .withColumn(
            "following", when(attends_next_term, lead("courses").over(student_window))
        )
        .withColumn("start", explode("courses"))
        .groupBy("stdnt_id", "start")
        .agg(successors.alias("successors"))
        .select("start", explode("successors").alias("end"))
        .groupBy("start", "end")
        .agg(count("*").alias("movers"))
        .withColumn("takers", F.max("movers").over(Window.partitionBy("start")))
        .filter(col("movers") * one_in >= col("takers"))
        .select("start", "end")
    )
    return shortest_paths(edges).withColumnsRenamed(
        {"start": "from_crs", "end": "to_crs"}
    )


def classmate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group each term's students into connected components based on shared sections.

    Each group is identified by its minimum student ID. To avoid generating student pairs, the graph
    uses sections as nodes: each of a student's sections has an edge to one representative section
    (``home``), and the student belongs to that section's component.
    """
    reader = open_source(spark, source)
    student_key = ["term", "stdnt_id"]
    section_key = ["term", "ref_num"]
    active_classes = reader.classes(reader.calendar.terms, active_only=True)
    classes = materialize(active_classes.select(*student_key, "ref_num").distinct())
    sections = materialize(
        classes.select(*section_key)
        .distinct()
        .withColumn("node", monotonically_increasing_id())
    )
    student_nodes = materialize(
        classes.join(sections, section_key).select(*student_key, "node")
    )
    home_nodes = materialize(
        student_nodes.groupBy(*student_key).agg(F.min("node").alias("home"))
    )
    edges = materialize(
        student_nodes.join(home_nodes, student_key)
        .select("home", "node")
        .toDF("a", "b")
        .distinct()
    )

    members = materialize(
        home_nodes.join(
            connected_components(edges).withColumnRenamed("node", "home"), "home"
        )
    )
    groups = members.groupBy("component").agg(
        F.min("stdnt_id").alias("group_id"), count("*").alias("group_size")
    )
    # Spark's skew join optimization only applies if neither side comes directly from an aggregate.
    return members.join(materialize(groups), "component").select(
        *student_key, "group_id", "group_size"
    )
