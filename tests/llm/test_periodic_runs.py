"""Tests that Lyndon arrays, longest common extensions and periodic runs match brute force."""

import random
from itertools import groupby, product

import numpy as np
import pytest

from milepost.errors import InvalidRequestError
from milepost.llm.lyndon import SEPARATOR, LongestCommonExtension, lyndon_array
from milepost.llm.periodic_runs import find_runs
from milepost.llm.queries import run_report
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_text, words
from tests.results import to_row_counts, rows

RNG = random.Random(14)


def brute_force_periodic_runs(tokens, min_length=12):
    """Find runs by trying every period in ascending order, so each run gets its smallest period."""
    token_ids = np.unique(np.array(tokens, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(tokens) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(token_ids[:-period] == token_ids[period:], prepend=0, append=0)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_run = lengths >= max(min_length, 2 * period)
        for span in zip(starts[is_run].tolist(), lengths[is_run].tolist()):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda r: r[::2],
    )


def collapse_runs(tokens, runs):
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return b" ".join(
        token for i, token in enumerate(tokens) if i not in dropped_positions
    ).decode()


def generate_edge_case_texts():
    fibonacci, previous = "ab", "a"
    while len(fibonacci) < 1500:
        fibonacci, previous = fibonacci + previous, fibonacci
    thue_morse = ["ab"[number.bit_count() % 2] for number in range(4096)]
    yield from map(
        " ".join, [fibonacci, thue_morse, "a" * 700, "a" * 600 + "b" + "a" * 600]
    )
    yield from (
        random_text(RNG, RNG.randrange(300), RNG.randrange(1, 5)) for _ in range(100)
    )
    for _ in range(60):
        repeats = (
            words(RNG, RNG.randrange(1, 90), RNG.choice([3, 900])) * 4
            for _ in range(12)
        )
        yield "\n".join(
            " ".join(repeat[: RNG.randrange(len(repeat) + 1)]) for repeat in repeats
        )


def test_lyndon_array_gives_distance_to_next_smaller_suffix():
    strings = [
        list(symbols)
        for size in range(7)
        for symbols in product((1, 2, 3), repeat=size)
    ]
    strings += [
        RNG.choices(range(1, upper_bound), k=150) for upper_bound in (2, 3, 4, 50) * 9
    ]
    actual = iter(
        lyndon_array(
            np.array([n for symbols in strings for n in (SEPARATOR, *symbols)])
        )
    )
    for string in strings:
        assert next(actual) == len(string) + 1
        for start in range(len(string)):
            smaller_suffix_starts = (
                end
                for end in range(start + 1, len(string) + 1)
                if string[end:] < string[start:]
            )
            assert next(actual) == next(smaller_suffix_starts) - start


def test_longest_common_extensions_are_exact_and_stop_at_separators():
    string = RNG.choices((1, 2), k=20) * 3
    extensions = LongestCommonExtension(
        np.array([SEPARATOR, *string, SEPARATOR, *string, SEPARATOR])
    )

    def common_prefix_length(left, right):
        is_equal, group = next(
            groupby(a == b for a, b in zip(left, right)), (False, ())
        )
        return len(list(group)) if is_equal else 0

    left, right = np.triu_indices(len(string), 1)
    expected_forward = [
        common_prefix_length(string[a:], string[b:]) for a, b in zip(left, right)
    ]
    expected_backward = [
        common_prefix_length(string[:a][::-1], string[:b][::-1])
        for a, b in zip(left, right)
    ]
    assert extensions.lengths(left + 1, right + 1).tolist() == expected_forward
    assert (
        extensions.lengths(left + 1, right + 1, backwards=True).tolist()
        == expected_backward
    )


@pytest.mark.parametrize("min_length", [12, 2])
def test_runs_and_collapsed_texts_match_brute_force(spark, min_length):
    doc_rows = [
        *enumerate(generate_edge_case_texts()),
        *EDGE_CASE_ROWS,
        (1, "é É " * 6),
    ]
    expected = []
    for doc_id, text in doc_rows:
        tokens = (text or "").encode().split()
        runs = brute_force_periodic_runs(tokens, min_length)
        expected.append((doc_id, len(tokens), tuple(runs), collapse_runs(tokens, runs)))
    assert rows(
        find_runs(make_documents(spark, doc_rows), min_length)
    ) == to_row_counts(*expected)


def test_finds_runs_at_end_of_long_documents(spark):
    distinct_words = " ".join(map(str, range(200_000)))
    texts = [f"{distinct_words} {'x y z ' * 4}", "a " * 150_000 + "b " + "a " * 150_000]
    assert rows(
        find_runs(make_documents(spark, list(enumerate(texts))))
    ) == to_row_counts(
        (0, 200_012, ((200_000, 12, 3),), f"{distinct_words} x y z"),
        (1, 300_001, ((0, 150_000, 1), (150_001, 150_000, 1)), "a b a"),
    )


def test_report_returns_first_longest_run(spark):
    docs_df = make_documents(
        spark, [(1, "x " + "a b c " * 4 + "a " + "d " * 13), (2, "a " * 11)]
    )
    columns = ("doc_id", "n_runs", "start", "length", "period", "exponent_milli")
    assert rows(run_report(docs_df), *columns) == to_row_counts(
        (1, 2, 1, 13, 3, 4333), (2, 0, *[None] * 4)
    )
    assert run_report(make_documents(spark, [])).isEmpty()
    assert rows(find_runs(make_documents(spark, [(1, None)]))) == to_row_counts(
        (1, 0, (), "")
    )
    with pytest.raises(InvalidRequestError):
        find_runs(docs_df, min_length=1)
