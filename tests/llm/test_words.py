"""Test the vectorised text helpers against Python reference implementations on arbitrary text."""

import os
import re
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from milepost.llm import tokenizing
from milepost.llm.expressions import prefix_scan
from milepost.llm.words import (
    LOWERCASE_TABLE,
    LOWERCASE_NO_PUNCTUATION_TABLE,
    Words,
    iter_text_chunks,
)

EDGE_CASE_STRATEGY = st.sampled_from(
    [*" \t\n\r\x0b\x0c\x1c\x85\xa0'sΣİé́A1.~", "<|endoftext|>"]
)
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(EDGE_CASE_STRATEGY | st.text(max_size=3)).map("".join),
    min_size=2,
)


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
@pytest.mark.parametrize(
    "translation, word",
    [
        (LOWERCASE_TABLE, rb"[^\x20\x09-\x0D]+"),
        (LOWERCASE_NO_PUNCTUATION_TABLE, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
)
def test_word_split_matches_regex_on_sliced_batch(translation, word, texts):
    words = Words.split(pa.array(texts, pa.string())[1:], translation)
    flat_words = words.vocabulary.take(words.codes).to_pylist()
    expected = [re.findall(word, (text or "").encode().lower()) for text in texts[1:]]
    assert [flat_words[start:end] for start, end in pairwise(words.bounds)] == expected


def test_chunking_does_not_drop_duplicate_or_split_rows():
    texts = ["x" * 900_000] * 5 + [None, "y" * 5_000_000, ""]
    chunks = list(iter_text_chunks([pa.record_batch({"text": texts})]))
    assert len(chunks) > 2
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_encoding_matches_tokenizer_with_cache_eviction(
    spark, monkeypatch, name, by_word
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 20)
    path = f"{os.environ['TOKENIZER_DIR']}/{name}.json"
    tokenizer = Tokenizer.from_file(path)
    encoder = tokenizing.TextEncoder(spark, path, 7)
    assert encoder.by_word == by_word

    @given(TEXTS_STRATEGY)
    @settings(deadline=None, database=None, max_examples=300)
    def assert_encoding_matches(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            [*tokenizer.encode(t or "", add_special_tokens=False).ids, 7] for t in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    assert_encoding_matches()


def test_prefix_scan_accumulates_across_block_boundaries(spark):
    lengths = [0, 1, 127, 128, 129, 256, 700]
    df = spark.createDataFrame(pa.table({"values": [list(range(n)) for n in lengths]}))
    for values, sums in df.select(
        "values", prefix_scan(col("values"), lambda acc, x: acc + x)
    ).collect():
        assert sums == list(accumulate(values))
