"""Test secret spans against Python regex and entropy reference implementations."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col, inline

from milepost.llm.queries import secret_findings
from milepost.llm.secret_scan import (
    PATTERN_KINDS,
    EntropyRules,
    find_secrets,
    max_window_entropy,
    redact_secrets,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents
from tests.results import to_row_counts, rows

# All keys, tokens and passwords in this file are synthetic test data.
RANDOM_KEY = "q7Zx2Lm9Rt4Vb8Kc1Wn6Hj3F"
HEX_KEY = "3f9a1c07be52d846a0c3"
SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RNG = random.Random(11)


def find_pattern_spans(text):
    candidates = [
        ("assign", match.span(2), 12)
        for match in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
    ]
    candidates += [
        ("access", match.span(), 18) for match in re.finditer("AKIA[A-Z0-9]+", text)
    ]
    candidates += [
        ("hex", match.span(), 16) for match in re.finditer("[0-9a-f]+", text)
    ]
    spans = [
        (kind, start, end)
        for kind, (start, end), min_length in candidates
        if end - start >= min_length
    ]
    return sorted(spans, key=lambda span: (span[1], PATTERN_KINDS.index(span[0])))


def shannon_entropy(window):
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def make_random_texts(count):
    fragments = [
        "token",
        "API_key",
        "PassWd",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
    ]
    fragments += [
        "AKIA",
        "QZ7X5W9",
        "token=",
        "deadbeef",
        "01928374",
        "x",
        "Sample",
        RANDOM_KEY,
    ]
    return ["".join(RNG.choices(fragments, k=RNG.randrange(60))) for _ in range(count)]


def test_pattern_spans_match_python_reference(spark):
    edge_cases = [
        "token=secret: abcdefghijklm",
        "token=" + "z" * 11,
        "token=" + "z" * 12,
    ]
    edge_cases += ["a" * 15, "a" * 16]
    edge_cases += [
        "AKIA" + "Z" * 13,
        "AKIA" + "Z" * 14,
        f"é token={HEX_KEY} " * 3000,
        "ab" * 100_000,
    ]
    input_rows = [*enumerate(make_random_texts(400) + edge_cases), *EDGE_CASE_ROWS]
    actual = Counter(
        (row.doc_id, *(tuple(span) for span in row.spans if span.kind in PATTERN_KINDS))
        for row in find_secrets(make_documents(spark, input_rows)).collect()
    )
    assert actual == Counter(
        (doc_id, *find_pattern_spans(text or "")) for doc_id, text in input_rows
    )


def test_reported_assignment_spans_include_key_name(spark, tmp_path):
    spans_by_text = {
        f'😀 "API_key": "{HEX_KEY}"': "assign:3:34,hex:14:34",
        "token=AKIA" + "Z" * 14: "assign:0:24,access:6:24",
        "password = " + "z" * 12: "assign:0:23",
        "password = " + "z" * 11: "",
        None: "",
    }
    make_documents(spark, list(enumerate(spans_by_text))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = sorted(secret_findings(spark, str(tmp_path)).collect())
    for row, expected in zip(actual, spans_by_text.values(), strict=True):
        assert [row[f"n_{kind}"] for kind in PATTERN_KINDS] == [
            *map(expected.count, PATTERN_KINDS)
        ]
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert re.sub(",entropy[^,]+", "", row.spans) == expected


def test_sliding_window_entropy_matches_brute_force(spark):
    alphabets = ["a", "ab", string.hexdigits, string.ascii_letters + "+/"]
    texts = [
        "".join(RNG.choices(alphabet, k=k))
        for alphabet in alphabets
        for k in (20, 21, 64, 20_000)
    ]
    docs_df = make_documents(spark, list(enumerate(texts)))
    for text, max_entropy in docs_df.select(
        "text", max_window_entropy(col("text"), 20)
    ).collect():
        expected = max(shannon_entropy(text[i : i + 20]) for i in range(len(text) - 19))
        assert max_entropy == pytest.approx(expected, abs=1e-9)


def find_entropy_spans(text, rules=EntropyRules()):
    for match in re.finditer(r"[A-Za-z0-9+/_-]{20,}", text):
        char_class = next(
            c for c in rules.classes if re.fullmatch(f"[{c.characters}]+", match[0])
        )
        segments = [match[0]]
        for pattern in rules.allowed:
            allowlist_regex = re.compile(pattern.replace(r"\p{XDigit}", "[0-9a-fA-F]"))
            segments = [
                part
                for segment in segments
                for part in allowlist_regex.sub(" ", segment).split()
            ]
        windows = (
            segment[i : i + 20]
            for segment in segments
            for i in range(len(segment) - 19)
        )
        if any(shannon_entropy(window) >= char_class.bits for window in windows):
            yield f"entropy_{char_class.name}", *match.span()


def test_entropy_spans_match_python_reference(spark):
    padded_keys = [
        "z1" * (offset // 2) + "z" * (offset % 2) + RANDOM_KEY[:15]
        for offset in range(250, 290)
    ]
    input_rows = list(enumerate([*make_random_texts(300), *padded_keys]))
    spans_df = find_secrets(make_documents(spark, input_rows)).select(
        "doc_id", inline("spans")
    )
    expected = [
        (doc_id, *span)
        for doc_id, text in input_rows
        for span in find_entropy_spans(text)
    ]
    assert len(expected) > 300
    assert rows(spans_df.filter(col("kind").startswith("entropy"))) == to_row_counts(
        *expected
    )


def test_flags_high_entropy_strings_unless_allowlisted(spark):
    secrets = {
        RANDOM_KEY: "entropy_base64",
        "z1" * 200 + RANDOM_KEY: "entropy_base64",
        f"io/samples/{RANDOM_KEY}": "entropy_base64",
        f"resampler/{RANDOM_KEY}": "entropy_base64",
        "".join(
            RNG.choices("GHJKLMNPQRSTVWXYZghjklmnpqrstvwyz", k=10**6)
        ): "entropy_base64",
        HEX_KEY.upper(): "entropy_hex",
        RANDOM_KEY.upper(): "entropy_base32",
        RANDOM_KEY.lower(): "entropy_base36",
    }
    allowlisted = [
        "123e4567-e89b-42d3-a456-9c6614f74b0d",
        "QuickBrownFoxJumpsOverTheLazyDog",
        "usr/lib/python3/dist-packages/x86_64",
        f"{RANDOM_KEY[:19]}EXAMPLE",
        string.ascii_uppercase + string.digits,
    ]
    below_threshold = ["a1B2" * 10, RANDOM_KEY[:19]]
    texts = [f"😀 {text}." for text in [*secrets, *allowlisted, *below_threshold]]
    docs_df = make_documents(spark, list(enumerate(texts)))
    spans_df = find_secrets(docs_df).select("doc_id", inline("spans"))
    expected = (
        (n, kind, 2, 2 + len(text)) for n, (text, kind) in enumerate(secrets.items())
    )
    assert rows(spans_df) == to_row_counts(*expected)
    unsuppressed_df = find_secrets(docs_df, EntropyRules(allowed=())).filter(
        "size(spans) > 0"
    )
    assert unsuppressed_df.count() >= len(secrets) + len(allowlisted) - 1


def test_redacts_detected_spans_except_plain_numbers(spark):
    numeric_text = "pi is 3.14159265358979323846, and password=1234567890123456"
    docs_df = make_documents(
        spark,
        list(enumerate([numeric_text, *make_random_texts(200), f"{HEX_KEY} é " * 500])),
    )
    spans = dict(find_secrets(docs_df).collect())
    expected = []
    for doc_id, text in docs_df.select("doc_id", "text").collect():
        masked_spans = (
            s
            for s in spans[doc_id]
            if s.kind != "hex" or not text[slice(*s[1:])].isdigit()
        )
        masked_positions = {
            i for span in masked_spans for i in range(span.start, span.end)
        }
        masked_text = "".join(
            "\0" if i in masked_positions else char for i, char in enumerate(text)
        )
        expected.append((doc_id, re.sub("\0+", "[SECRET]", masked_text)))
    assert expected[0] == (0, "pi is 3.14159265358979323846, and password=[SECRET]")
    assert rows(redact_secrets(docs_df), "doc_id", "text") == to_row_counts(*expected)


@pytest.mark.parametrize("listed", [EDGE_CASE_ROWS, []])
def test_rows_without_secrets_are_unchanged(spark, listed):
    docs_df = make_documents(spark, listed)
    assert rows(redact_secrets(docs_df)) == rows(docs_df)
