"""Test quality metrics against a Python reference and check each quality rule in isolation."""

import random
import re
from collections import Counter

import pytest

from milepost.errors import InvalidRequestError
from milepost.llm.quality import (
    DEFAULT_RULES,
    MEASURES,
    STOP_WORDS,
    QualityRule,
    assess_quality,
    drop_low_quality,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_text, words
from tests.results import to_row_counts, rows

RNG = random.Random(10)
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counts(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_quality_text(word_count=80, line=10, before="", after=""):
    tokens = [word if n % 4 else "the" for n, word in enumerate(words(RNG, word_count))]
    return "\n".join(
        before + " ".join(tokens[n : n + line]) + after
        for n in range(0, word_count, line)
    )


def test_base_counts_match_python_reference(spark):
    fragments = [
        "a",
        "A",
        "b",
        "é😀",
        "#",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "\x0b",
    ]
    texts = ["".join(RNG.choices(fragments, k=RNG.randrange(200))) for _ in range(300)]
    texts += [random_text(RNG, RNG.randrange(40), 3) for _ in range(100)]
    texts += ["a a a", "a a a a", "x " * 90_000, random_text(RNG, 90_000, 60)]
    input_rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = rows(
        assess_quality(make_documents(spark, input_rows)), "doc_id", *BASE_COUNTS
    )
    assert actual == to_row_counts(
        *((doc_id, *counts(text or "")) for doc_id, text in input_rows)
    )


def test_additional_counts_and_verdict_match_python_reference(spark):
    affixes = ["", "", "", "- ", " • ", "É", "...", "… ", " The", "\n", " #"]
    shapes = [(RNG.randrange(40, 90), RNG.randrange(2, 30)) for _ in range(200)]
    texts = [make_quality_text(*shape, *RNG.choices(affixes, k=2)) for shape in shapes]
    actual = assess_quality(make_documents(spark, list(enumerate(texts)))).collect()
    for row in actual:
        text = texts[row.doc_id]
        lines = [line.strip() for line in text.split("\n") if line.strip()]
        expected = dict(zip(BASE_COUNTS, counts(text))) | {
            "n_stop_words": sum(
                word[0].lower() + word[1:] in STOP_WORDS for word in text.split()
            ),
            "n_capitals": sum(map(str.isupper, text)),
            "n_lines": len(lines),
            "n_bullet_lines": sum(line[0] in "-*•" for line in lines),
            "n_ellipsis_lines": sum(line.endswith(("...", "…")) for line in lines),
        }
        assert expected.items() <= row.asDict().items()
        metrics = {
            name: expected[a] / expected.get(b, 1) for name, (a, b) in MEASURES.items()
        }
        assert row.kept == all(
            r.low <= metrics[r.measure] <= r.high for r in DEFAULT_RULES
        )
    assert 20 < sum(row.kept for row in actual) < 180


def test_each_default_rule_rejects_text_independently(spark):
    cases = {
        "words": make_quality_text(49),
        "mean_word_length": f"{make_quality_text()} {'z' * 900}",
        "symbols_per_word": make_quality_text(after=" ##"),
        "stop_word_share": random_text(RNG, 80),
        "repeated_word_share": " ".join([make_quality_text(40, line=40)] * 2),
        "capital_share": make_quality_text().upper().replace("THE", "The"),
        "duplicate_line_share": make_quality_text(after="\nmenu"),
        "bullet_line_share": make_quality_text(before=" • "),
        "ellipsis_line_share": make_quality_text(after="... "),
        "words_per_line": make_quality_text(line=2),
    }
    assert list(cases) == [rule.measure for rule in DEFAULT_RULES]
    docs_df = make_documents(
        spark, [*enumerate(cases.values()), (50, make_quality_text(50)), (51, None)]
    )
    expected_failures = (
        (n, (name,), False) for n, name in [*enumerate(cases), (51, "words")]
    )
    verdicts = rows(assess_quality(docs_df), "doc_id", "failed_rules", "kept")
    assert verdicts == to_row_counts(*expected_failures, (50, (), True))
    assert rows(drop_low_quality(docs_df)) == rows(docs_df.filter("doc_id = 50"))


def test_custom_rules_and_empty_input(spark):
    docs_df = make_documents(spark, [(1, "og x"), (2, "og x y")])
    filtered_df = drop_low_quality(
        docs_df, [QualityRule("stop_word_share", low=0.5)], stop_words={"og"}
    )
    assert rows(filtered_df, "doc_id") == to_row_counts((1,))
    assert drop_low_quality(docs_df, []).count() == 2
    assert assess_quality(make_documents(spark, [])).isEmpty()
    with pytest.raises(InvalidRequestError):
        QualityRule("elegance", low=1)
