"""Tests that a curriculum meets each source's target size and follows its mixing schedule."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, get, lit, when

from milepost.llm.curriculum import Curriculum, build_schedule_column
from milepost.llm.queries import curriculum_usage
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_text
from tests.results import rows

RNG = random.Random(16)
SCHEDULES = {
    "fading": [4, 0],
    "late": [0, 0, 1, 9],
    "even": [1],
    "tiny": [5, 5],
    None: [1, 2, 1],
}
SOURCES = ["fading", "fading", "fading", "late", "even", "even", "unwanted", None]
DOCUMENT_ROWS = [
    *((n, random_text(RNG, RNG.randrange(40))) for n in range(800)),
    *EDGE_CASE_ROWS,
]
DOCUMENT_ROWS += [(-1, "three tiny words"), (804, random_text(RNG, 30_000))]


def size(text):
    return len((text or "").encode().split())


def get_source(doc_id):
    return (
        None
        if doc_id is None
        else "tiny" if doc_id < 0 else SOURCES[doc_id % len(SOURCES)]
    )


def add_source_column(docs_df):
    source = get(lit(SOURCES), (col("doc_id") % len(SOURCES)).cast("int"))
    return docs_df.withColumn(
        "source", when(col("doc_id") < 0, "tiny").otherwise(source)
    )


def redistribute_targets(sizes, weights):
    targets, uncapped = dict.fromkeys(sizes, 0.0), {
        name for name in sizes if weights.get(name)
    }
    while uncapped:
        remaining_budget = sum(sizes.values()) - sum(
            targets[name] for name in sizes.keys() - uncapped
        )
        scale = remaining_budget / sum(weights[name] for name in uncapped)
        targets |= {
            name: min(scale * weights[name], 3 * sizes[name]) for name in uncapped
        }
        over_cap = {
            name for name in uncapped if scale * weights[name] > 3 * sizes[name]
        }
        uncapped = uncapped - over_cap if over_cap else set()
    return targets


@pytest.fixture(scope="module")
def curriculum(spark):
    # Keep sort output spread over multiple partitions, as it would be for a large table.
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return Curriculum(
        add_source_column(make_documents(session, DOCUMENT_ROWS)),
        build_schedule_column(SCHEDULES),
    )


def test_targets_match_iterative_capped_redistribution(curriculum):
    sizes = Counter()
    for doc_id, text in DOCUMENT_ROWS:
        sizes[get_source(doc_id)] += size(text)
    weights = {
        "fading": 2,
        "late": 5.5 / 3,
        "even": 1,
        "tiny": 5,
        None: 1.5,
        "unwanted": 0,
    }
    source_rows = curriculum.sources().collect()
    assert {row.source: row.source_size for row in source_rows} == sizes
    assert {row.source: row.weight for row in source_rows} == pytest.approx(weights)
    targets = redistribute_targets(sizes, weights)
    assert {row.source: row.target for row in source_rows} == pytest.approx(targets)
    assert 1 < sum(targets[name] == 3 * sizes[name] for name in sizes) < 5

    usage = curriculum.usage().collect()
    sampled_words = Counter()
    assert Counter(row[:2] for row in usage) == Counter(
        (n, size(text)) for n, text in DOCUMENT_ROWS
    )
    for row in usage:
        sampled_words[get_source(row.doc_id)] += row.taken
        epochs = row.target / row.source_size
        assert np.floor(epochs) * row.size <= row.taken <= np.ceil(epochs) * row.size
    assert sampled_words == {name: round(target) for name, target in targets.items()}


def test_document_midpoints_follow_source_schedule(curriculum):
    samples = curriculum.texts().collect()
    by_source = defaultdict(list)
    assert [row.position for row in samples] == [
        0,
        *accumulate(row.words for row in samples[:-1]),
    ]
    assert [row.time for row in samples] == sorted(row.time for row in samples)
    for row in samples:
        assert size(row.text) == row.words
        by_source[row.source].append(row)
    times = np.linspace(0, 1, 200_001)
    for source, source_samples in by_source.items():
        knots = SCHEDULES[source]
        word_counts = np.array([row.words for row in source_samples])
        cum_weights = np.cumsum(np.interp(times, np.linspace(0, 1, len(knots)), knots))
        quantiles = np.interp(
            [row.time for row in source_samples], times, cum_weights / cum_weights[-1]
        )
        assert quantiles == pytest.approx(
            (word_counts.cumsum() - word_counts / 2) / word_counts.sum(), abs=1e-4
        )


def test_order_is_independent_of_partitioning_and_input_order(spark, curriculum):
    reordered = Curriculum(
        add_source_column(make_documents(spark, DOCUMENT_ROWS[::-1])),
        build_schedule_column(SCHEDULES),
    )
    assert rows(reordered.order()) == rows(curriculum.order())


def test_report_assigns_round_robin_weights_without_python_udfs(spark, sample, capsys):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += size(doc["text"])
    targets = redistribute_targets(
        sizes, {name: i % 3 + 1 for i, name in enumerate(sorted(sizes))}
    )
    report_df = curriculum_usage(spark, sample)
    actual = {row.doc_id: row[1:4] for row in report_df.collect()}
    for doc in docs:
        expected = size(doc["text"]), sizes[doc["source"]], targets[doc["source"]]
        assert actual[doc["doc_id"]] == pytest.approx(expected, rel=1e-12)
    report_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert (
        Curriculum(add_source_column(make_documents(spark, [])), array(lit(1)))
        .usage()
        .isEmpty()
    )
    with pytest.raises(Exception, match="none negative"):
        Curriculum(
            add_source_column(make_documents(spark, EDGE_CASE_ROWS)),
            build_schedule_column({}, [1, -1]),
        )
