"""Tests for the skew-resistant operators that replace standard windows and joins."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_list, spark_partition_id

from milepost.operators.graphs import connected_components, shortest_paths
from milepost.operators.joins import as_of_join, broadcast_if_small, salted_join
from milepost.operators.ordering import with_row_number_and_lead
from milepost.parallel import locked_cached_property, run_concurrently
from milepost.plans.award_steps import course_test_windows
from tests.college import College
from tests.results import to_row_counts, rows, get_sql_rows


def create_df(spark, column_names, data):
    return spark.createDataFrame(
        pa.table(dict(zip(column_names.split(), map(list, zip(*data)))))
    )


@pytest.fixture
def many_partitions(spark):
    """Return a session with AQE partition coalescing disabled to simulate a large table."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "11")
    return session


def test_row_number_and_lead_span_partitions_of_hot_key(many_partitions):
    rng = random.Random(1)
    data = [
        (rng.choice("aaaaaabcdefg"), rng.randrange(4), tiebreaker)
        for tiebreaker in range(600)
    ]
    data += [("a", 2, None), ("z", 0, None)]
    groups = defaultdict(list)
    for row in sorted(data, key=lambda row: (row[1], row[2] is None, row[2])):
        groups[row[0]].append(row)
    expected = [
        (*row, row_number, group[row_number][1] if row_number < len(group) else None)
        for group in groups.values()
        for row_number, row in enumerate(group, start=1)
    ]
    numbered_df = with_row_number_and_lead(
        create_df(many_partitions, "key day tie", data), ["key"], ["day", "tie"]
    )
    assert rows(numbered_df) == to_row_counts(*expected)

    by_partition = numbered_df.filter("key = 'a'").groupBy(spark_partition_id())
    partition_sizes = [
        len(positions)
        for _, positions in by_partition.agg(collect_list("position")).collect()
    ]
    assert max(partition_sizes) < 0.6 * sum(partition_sizes)


def test_course_test_windows_handle_skewed_student_id(many_partitions, tmp_path):
    rng, college = random.Random(2), College()
    college.english_course("ENG1", "C")
    for _ in range(2_500):
        college.enroll(
            "front_desk", "ENG1", on=rng.choice([20160815] * 5 + [20160816, 20160901])
        )
        college.enroll(
            "front_desk", "ENG1", on=20160100 + rng.randint(1, 9), term="20162"
        )
    college.enroll("ann", "ENG1")
    source = college.write(tmp_path)
    windows_df = course_test_windows(many_partitions, source)
    assert rows(windows_df) == to_row_counts(
        *get_sql_rows(source, "course_test_windows")
    )


@pytest.mark.parametrize("max_rows, is_broadcast", [(10, True), (9, False)])
def test_broadcasts_lookup_only_within_row_limit(spark, capsys, max_rows, is_broadcast):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = session.range(100).join(
        broadcast_if_small(session.range(10), max_rows), "id"
    )
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert joined_df.count() == 10


def test_as_of_join_matches_same_day_and_preserves_all_fact_rows(spark):
    facts_df = create_df(
        spark, "key day", [("a", 1), ("a", 5), ("a", 5), ("a", 9), ("b", 5)]
    )
    history_df = create_df(
        spark, "key since level", [("a", 2, 10), ("a", 5, None), ("a", 8, 30)]
    )
    joined_df = as_of_join(facts_df, history_df, ["key"], "day", "since")
    assert rows(joined_df) == to_row_counts(
        ("a", 1, None, None),
        ("a", 5, 5, None),
        ("a", 5, 5, None),
        ("a", 9, 8, 30),
        ("b", 5, None, None),
    )


def test_connected_components_handle_long_path_star_and_self_loop(spark):
    path, star = range(120), range(200, 500)
    edges = [
        *zip(path, path[1:]),
        *((star[0], leaf) for leaf in star),
        (900, 900),
        (7, 6),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        create_df(spark, "a b", edges)
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [set(path), set(star), {900}]


def test_shortest_paths_respect_edge_direction_in_cycle(spark):
    size = 11
    edges_df = create_df(
        spark, "start end", [(node, (node + 1) % size) for node in range(size)]
    )
    expected = [
        (a, b, (b - a) % size) for a in range(size) for b in range(size) if a != b
    ]
    assert rows(shortest_paths(edges_df)) == to_row_counts(*expected)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_locked_cached_property_computes_once_across_threads(spark):
    calls = []

    class Pipeline:
        @locked_cached_property
        def stage(self):
            calls.append(spark.range(3).count())
            return len(calls)

    pipeline = Pipeline()
    assert run_concurrently(spark, *[lambda: pipeline.stage] * 4) == [1, 1, 1, 1]


@pytest.mark.parametrize("max_rows", [1, 10], ids=["salted", "broadcast"])
def test_salted_join_preserves_matches_and_distributes_hot_key(
    many_partitions, max_rows
):
    facts = [("desk", n) for n in range(600)] + [
        ("ann", 1),
        ("ann", 1),
        ("ben", 2),
        (None, 3),
    ]
    lookup_df = create_df(
        many_partitions, "key label", [("desk", "D"), ("ann", "A"), (None, "N")]
    )
    facts_df = create_df(many_partitions, "key n", facts).repartition(4)
    joined_df = salted_join(facts_df, lookup_df, ["key"], max_rows)
    assert rows(joined_df) == to_row_counts(
        *((key, n, key[0].upper()) for key, n in facts[:-2])
    )
    assert max(rows(joined_df.select(spark_partition_id())).values()) < len(facts) / 3
