"""Tests that the containment join exactly matches a brute-force sliding-window search."""

import random
import re

import pyarrow as pa
import pytest

from milepost.llm import decontamination
from milepost.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_text, words
from tests.results import to_row_counts, rows


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_matches_by_sliding_window(text, items, config):
    doc_words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = split(item)
        window_size = min(len(item_words), config.window_words)
        shingle_size = min(window_size, config.shingle_words)
        offsets = range(window_size - shingle_size + 1)
        for item_start in (
            range(len(item_words) - window_size + 1) if item_words else ()
        ):
            for doc_start in range(len(doc_words) - window_size + 1):
                num_matches = sum(
                    doc_words[doc_start + n :][:shingle_size]
                    == item_words[item_start + n :][:shingle_size]
                    for n in offsets
                )
                if 100 * num_matches >= config.percent * len(offsets):
                    hit_positions.update(range(doc_start, doc_start + window_size))
                    matched_ids.add(item_id)
    return (
        len(doc_words),
        tuple(sorted(hit_positions)),
        tuple(sorted(matched_ids - {None})),
    )


def create_benchmark_df(spark, items):
    schema = pa.schema(
        {"item_id": pa.int64(), "text": pa.string(), "words": pa.string()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, item)) for item in items], schema
    )
    return spark.createDataFrame(table)


def make_contaminated_corpus():
    rng = random.Random(6)
    long_items = [words(rng, count, 30) for count in (10, 11, 18, 18)]
    items = [
        *enumerate(" ".join(item) for item in long_items),
        (10, " ".join(long_items[2][3:15])),
    ]
    items += [(11, "ONE"), (12, "comes, twice"), (12, "comes twice"), (13, "ha " * 12)]
    items += [(14, None), (15, "?!"), (None, "quite another"), (16, "Ünï Çode 字字")]
    texts = [
        "ha " * 9,
        "Ha! " * 14,
        " ".join(long_items[0][:5]),
        " ".join(long_items[0][5:]),
    ]
    for _ in range(60):
        passage = rng.choice(long_items)[rng.randrange(4) :][: rng.randrange(8, 19)]
        if rng.random() < 0.3:
            passage[rng.randrange(len(passage))] = "changed"
        parts = [
            *words(rng, rng.randrange(3), 30),
            *passage,
            *words(rng, rng.randrange(3), 30),
        ]
        texts.append(rng.choice([" ", ", ", "_", "\n"]).join(parts).title())
    return items, [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(8, 2, percent=70)], ids=str
)
def test_hits_match_sliding_window_reference(spark, matching):
    items, doc_rows = make_contaminated_corpus()
    expected = [
        (doc_id, *find_matches_by_sliding_window(text, items, matching))
        for doc_id, text in doc_rows
    ]
    assert (
        20
        < sum(bool(hit_positions) for _, _, hit_positions, _ in expected)
        < len(doc_rows) - 5
    )
    result_df = find_contamination(
        make_documents(spark, doc_rows), create_benchmark_df(spark, items), matching
    )
    assert rows(result_df) == to_row_counts(*expected)


def test_saturated_filter_drops_same_documents(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 64)
    items, doc_rows = make_contaminated_corpus()
    docs_df = make_documents(spark, doc_rows)
    clean_df = drop_contaminated(docs_df, create_benchmark_df(spark, items))
    assert clean_df.columns == docs_df.columns
    expected = [
        row
        for row in doc_rows
        if not find_matches_by_sliding_window(row[1], items, MatchConfig())[1]
    ]
    assert rows(clean_df, "doc_id", "text") == to_row_counts(*expected)


def test_detects_contamination_at_end_of_long_document(spark):
    item = "q w e r t y u i o p"
    docs_df = make_documents(
        spark, [(1, f"{random_text(random.Random(7), 500_000)} {item}")]
    )
    result_df = find_contamination(docs_df, create_benchmark_df(spark, [(3, item)]))
    assert rows(result_df) == to_row_counts(
        (1, 500_010, tuple(range(500_000, 500_010)), (3,))
    )


def test_handles_empty_benchmark_and_empty_corpus(spark):
    result_df = find_contamination(
        make_documents(spark, [(1, "a b")]), create_benchmark_df(spark, [])
    )
    assert rows(result_df) == to_row_counts((1, 2, (), ()))
    assert find_contamination(
        make_documents(spark, []), create_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
