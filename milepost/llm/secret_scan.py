"""Detect and redact secrets using regex patterns and sliding-window entropy, in pure Spark SQL.

Three patterns cover the common formats, and their matches are not subject to the allow-list:

- ``assign``: a value of 12 or more characters assigned to a password, secret, token or API key;
- ``access``: an access key id, ``AKIA`` followed by 14 or more upper-case letters and digits;
- ``hex``: 16 or more lower-case hexadecimal digits.

In addition, every long run of key-like characters is a candidate. It is a secret if any window not
suppressed by the allow-list reaches the entropy threshold of the candidate's character class.
Windows catch keys behind a long, low-entropy prefix, which whole-string entropy would miss.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    array_sort,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    flatten,
    greatest,
    least,
    lit,
    octet_length,
    overlay,
    regexp_extract,
    regexp_extract_all,
    sequence,
    signum,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from milepost.errors import InvalidRequestError
from milepost.llm.documents import select_id_and_text
from milepost.llm.expressions import let, prefix_scan

PATTERN_KINDS = ("assign", "access", "hex")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = "[0-9a-f]{16,}"
_KEY_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_PLAIN_NUMBER_PATTERN = "^[0-9]++(?:e[0-9]{0,3})?$"
_WINDOWS_PER_CHUNK = 256


@dataclass(frozen=True)
class CharacterClass:
    """A set of ``characters`` and its entropy threshold for secrets, in ``bits`` per character."""

    name: str
    characters: str
    bits: float


@dataclass(frozen=True)
class EntropyRules:
    """Settings for entropy-based secret detection.

    A candidate belongs to the first class that contains all its characters. The thresholds are
    about one standard deviation below the mean entropy of a random window of their class. The
    ``allowed`` regexes are applied in order, each splitting the candidate on its matches, which
    suppresses only the windows that overlap a match.
    """

    window: int = 20
    classes: tuple[CharacterClass, ...] = (
        CharacterClass("hex", "0-9a-fA-F", 3.1),
        CharacterClass("base36", "0-9a-z", 3.6),
        CharacterClass("base32", "0-9A-Z", 3.6),
        CharacterClass("base64", "0-9A-Za-z+/_-", 3.8),
    )
    allowed: tuple[str, ...] = (
        # Numbers and UUIDs.
        r"^[0-9+/_-]+$",
        r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}",
        # Words, identifiers and paths: conventional casing, with digits only at a segment's end.
        r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z0-9])|[A-Za-z]?[0-9]*+(?:[+/_-]|$))++$",
        # Placeholders and sequential letters or digits.
        r"(?i:example|sample|placeholder|dummy|changeme|redacted|x{6})",
        r"(?i:abcdefgh)|01234567",
    )

    def __post_init__(self):
        if not 2 <= self.window < 128 or not self.classes:
            raise InvalidRequestError(
                "entropy needs a window of 2 to 127, and a character class"
            )


def find_secrets(
    docs: DataFrame, rules: EntropyRules = EntropyRules(), names: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (see ``secret_spans``) per row. A null text has no spans.

    Rows are scanned independently, without a shuffle, so duplicate rows and null ids need no
    special handling, and empty input gives empty output. Each text is scanned whole, which takes a
    few times its size in memory.
    """
    spans = secret_spans(col("text"), rules, names=names)
    return select_id_and_text(docs).select("doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame, rules: EntropyRules = EntropyRules(), mask: str = "[SECRET]"
) -> DataFrame:
    """Replace secrets in ``text`` with ``mask``, merging overlapping spans.

    All input rows and columns are preserved. A long number, such as the digits of a fraction, is
    not redacted unless it is assigned as a secret. A null text stays null.
    """
    text = col("text").cast("string")

    def redact(spans: Column) -> Column:
        masked = let(split(text, ""), lambda chars: _mask_spans(chars, spans, mask))
        return when(size(spans) == 0, text).otherwise(masked)

    return docs.withColumn(
        "text", let(secret_spans(text, rules, numbers=False), redact)
    )


def secret_spans(
    text: Column,
    rules: EntropyRules = EntropyRules(),
    numbers: bool = True,
    names: bool = False,
) -> Column:
    """Return an array of (``kind``, ``start``, ``end``) structs locating the secrets in ``text``.

    Offsets are zero-based code points, and ``end`` is exclusive. Spans are sorted by start, then in
    the order of ``PATTERN_KINDS``, with ``entropy_<class>`` last. If ``numbers`` is false, ``hex``
    matches that look like decimal numbers are skipped. An ``assign`` span covers the value or, if
    ``names`` is true, the whole match including the key name.
    """
    text = coalesce(text, lit(""))

    def classify_assignment(match: Column) -> Column:
        value = regexp_extract(match, _ASSIGNMENT_PATTERN, 2)
        kind = when(F.length(value) >= _MIN_ASSIGNED_LENGTH, "assign")
        return _make_finding(kind, match, match if names else value)

    def classify_hex(match: Column) -> Column:
        return _make_finding(
            when(~match.rlike(_PLAIN_NUMBER_PATTERN) | numbers, "hex"), match, match
        )

    candidate_pattern = f"{_KEY_CHAR_PATTERN}{{{rules.window},}}"
    per_kind = [
        _find_match_spans(text, _ASSIGNMENT_PATTERN, classify_assignment),
        _find_match_spans(
            text,
            _ACCESS_KEY_PATTERN,
            lambda match: _make_finding(lit("access"), match, match),
        ),
        _find_match_spans(text, _HEX_PATTERN, classify_hex),
        _find_match_spans(
            text,
            candidate_pattern,
            lambda match: _make_finding(
                _classify_by_entropy(match, rules), match, match
            ),
        ),
    ]
    # The sort is stable, so spans with the same start stay ordered by kind.
    return array_sort(
        concat(*per_kind), lambda a, b: signum(a.start - b.start).cast("int")
    )


def max_window_entropy(candidate: Column, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, of any window of an ASCII string.

    With character counts ``c``, a window's entropy is ``log2(window) - sum(c * log2(c)) / window``.
    Each slide decrements one count and increments another, so the sum is updated incrementally.
    The counts are stored as the bytes of a short binary value. The window starts filled with NULs.
    """
    terms = [n * math.log2(n) if n else 0.0 for n in range(window + 1)]
    deltas = array(*(lit(higher - lower) for lower, higher in pairwise(terms)))

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def scan_windows(char_slots: Column) -> Column:
        def slide(acc: Column, i: Column) -> Column:
            slots, counts = (char_slots[i], char_slots[i + window]), acc.counts
            n_out, n_in = [
                F.ascii(substring(counts, n, 1).cast("string")) for n in slots
            ]
            for slot, count in zip(slots, (n_out - 1, n_in + 1)):
                counts = overlay(counts, F.char(count).cast("binary"), slot, 1)
            min_total = least(acc.least, when(i >= window, acc.total))
            updated = make_state(
                counts, acc.total - deltas[n_out - 1] + deltas[n_in], min_total
            )
            return when(slots[0] != slots[1], updated).otherwise(
                acc.withField("least", min_total)
            )

        initial_counts = lit(bytes([window]).ljust(128, b"\0"))
        steps = sequence(lit(0), size(char_slots) - window - 1)
        initial = make_state(initial_counts, lit(terms[-1]), lit(terms[-1]))
        min_total = aggregate(
            steps, initial, slide, lambda acc: least(acc.least, acc.total)
        )
        return math.log2(window) - min_total / window

    candidate_slots = transform(split(candidate, ""), lambda char: F.ascii(char) + 1)
    padded = concat(array_repeat(lit(1), window), candidate_slots)
    return when(F.length(candidate) >= window, let(padded, scan_windows))


def _has_high_entropy_window(segment: Column, window: int, threshold: Column) -> Column:
    """Check whether any window reaches ``threshold``, stopping at the first chunk that has one."""

    def scan_chunks(data: Column) -> Column:
        def has_high_entropy(start: Column) -> Column:
            chunk = substring(data, start, _WINDOWS_PER_CHUNK + window - 1).cast(
                "string"
            )
            return max_window_entropy(chunk, window) >= threshold

        last_start = F.length(data) - window + 1
        return exists(
            sequence(lit(1), last_start, lit(_WINDOWS_PER_CHUNK)), has_high_entropy
        )

    return when(
        octet_length(segment) >= window, let(segment.cast("binary"), scan_chunks)
    )


def _classify_by_entropy(candidate: Column, rules: EntropyRules) -> Column:
    """Return ``entropy_<class>`` if the candidate is a secret, otherwise null."""
    segments = array(candidate)
    for pattern in rules.allowed:
        segments = _split_on_pattern(segments, pattern)

    def classify(char_class: Column) -> Column:
        is_secret = exists(
            segments,
            lambda segment: _has_high_entropy_window(
                segment, rules.window, char_class.bits
            ),
        )
        return when(is_secret, char_class.kind)

    class_matches = (
        when(
            candidate.rlike(f"^[{spec.characters}]+$"),
            struct(
                lit(f"entropy_{spec.name}").alias("kind"), lit(spec.bits).alias("bits")
            ),
        )
        for spec in rules.classes
    )
    return let(coalesce(*class_matches), classify)


def _split_on_pattern(segments: Column, pattern: str) -> Column:
    return flatten(transform(segments, lambda segment: split(segment, pattern)))


def _make_finding(kind: Column, match: Column, secret: Column) -> Column:
    """Build a finding struct for ``secret``, a suffix of ``match``. Null ``kind`` means no secret."""
    lengths = F.length(match).alias("matched"), F.length(secret).alias("length")
    return struct(kind.alias("kind"), *lengths)


def _find_match_spans(
    text: Column, pattern: str, classify: Callable[[Column], Column]
) -> Column:
    """Return spans for the leftmost, non-overlapping matches that ``classify`` flags as secrets.

    Spark does not expose match offsets, so end offsets are computed as a running sum of match and
    gap lengths. This is done only for the few texts that have a finding.
    """

    def locate_findings(findings: Column) -> Column:
        def make_span(finding: Column, end: Column) -> Column:
            start = end - finding.length
            return struct(
                finding.kind.alias("kind"), start.alias("start"), end.alias("end")
            )

        gaps = F.slice(split(text, pattern), 1, size(findings))
        lengths = zip_with(
            gaps, findings, lambda gap, finding: F.length(gap) + finding.matched
        )
        spans = zip_with(findings, prefix_scan(lengths, lambda a, b: a + b), make_span)
        has_secret = exists(findings, lambda finding: finding.kind.isNotNull())
        flagged_spans = F.filter(spans, lambda span: span.kind.isNotNull())
        return when(has_secret, flagged_spans).otherwise(array())

    return let(
        transform(regexp_extract_all(text, lit(pattern), 0), classify), locate_findings
    )


def _mask_spans(chars: Column, spans: Column, mask: str) -> Column:
    def slice_text(start: Column, end: Column) -> Column:
        pos = (start + 1).cast("int")
        length = (end - start).cast("int")
        return array_join(F.slice(chars, pos, length), "")

    def build_masked_text(max_ends: Column) -> Column:
        def mask_span(span: Column, i: Column) -> Column:
            prev_end = when(i == 0, 0).otherwise(max_ends[i - 1])
            starts_group = (i == 0) | (span.start > prev_end)
            return when(
                starts_group, concat(slice_text(prev_end, span.start), lit(mask))
            )

        suffix = slice_text(element_at(max_ends, -1), size(chars))
        return concat(array_join(transform(spans, mask_span), ""), suffix)

    return let(prefix_scan(spans.end, lambda a, b: greatest(a, b)), build_masked_text)
