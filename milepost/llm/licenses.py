"""License detection using the Dice coefficient of word bigrams, in pure Spark SQL.

Texts and templates share the same normalization: lowercase, alphanumeric tokens, and "licence"
replaced with "license". A license may be a whole file, a header above other text or a single
sentence, so the candidate passages are the full text and each paragraph, line and sentence within a
line. Each block of consecutive lines that have at least half their bigrams in the templates is also
a candidate, which detects a multi-paragraph license anywhere in a longer text.

The Dice coefficient is at most ``2 * min(k, t) / (s + t)``, where the passage has ``s`` bigrams,
``k`` of them occur in any template, and the template has ``t`` bigrams. The intersection is only
computed for templates whose upper bound meets the threshold. ``k`` is estimated with a hash filter,
so collisions can only overestimate it.
"""

import json
import zlib
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    flatten,
    from_json,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from milepost.errors import InvalidRequestError
from milepost.llm.documents import select_id_and_text
from milepost.llm.expressions import count, let, ngrams
from milepost.llm.license_templates import TEMPLATES

_SLOTS_PER_BIGRAM = 16


def scan_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, the best ``license``, its ``dice`` score and all ``licenses`` per row.

    ``templates`` are (license id, text) pairs. Each passage matches only its most similar template,
    provided the similarity is at least ``percent``; ties go to the id that sorts first. The best
    license is the one with the most matching bigrams, so a full text outranks a notice.

    Unmatched texts, including null, empty and single-word ones, get nulls and an empty list. Rows
    are processed independently without a shuffle, so duplicate rows and null ids do not affect the
    results. Empty input gives empty output. Each text is held in memory, at about 300 bytes per word.
    """
    if not templates or not 0 < percent <= 100:
        raise InvalidRequestError(
            "a scan needs a template, and a threshold from 1 to 100 percent"
        )
    catalog = _build_template_catalog(docs.sparkSession, templates)

    def summarize_matches(matches: Column) -> Column:
        by_overlap = transform(
            matches, lambda match: struct(-match.overlap, match.alias("match"))
        )
        best = array_min(by_overlap).match
        return struct(
            best.license.alias("license"),
            (-best.rank).alias("dice"),
            sort_array(array_distinct(matches.license)).alias("licenses"),
        )

    vocabulary = {bigram for template in catalog for bigram in template.bigrams}
    passages = _extract_passages(
        coalesce("text", lit("")), build_bigram_filter(vocabulary), percent
    )
    best_matches = transform(
        passages, lambda passage: _best_match(passage, catalog, percent)
    )
    matches = F.filter(best_matches, lambda match: match.isNotNull())
    return select_id_and_text(docs).select(
        "doc_id", inline(array(let(matches, summarize_matches)))
    )


def word_bigrams(text: Column) -> Column:
    """Return the distinct word bigrams of the normalized text."""
    words = regexp_extract_all(
        replace(lower(text), lit("licence"), lit("license")), lit(r"[\p{L}\p{N}]+"), 0
    )
    return array_distinct(let(words, lambda tokens: ngrams(tokens, 2)))


def build_bigram_filter(bigrams: set[str]) -> bytes:
    """Build a hash filter with one byte per CRC-32 bucket, set to 1 if any bigram hashes to it."""
    table = bytearray(_SLOTS_PER_BIGRAM * len(bigrams) + 1)
    for bigram in bigrams:
        table[zlib.crc32(bigram.encode()) % len(table)] = 1
    return bytes(table)


def _struct_array_literal(rows: list[dict], fields: str) -> Column:
    """Build an array of structs that Spark constant-folds into a single literal."""
    return from_json(lit(json.dumps(rows)), f"array<struct<{fields}>>")


def _build_template_catalog(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[Row]:
    """Collect each template's license id and bigrams, using the same expression as for documents."""
    rows = [{"license": license_id, "text": text} for license_id, text in templates]
    templates_df = spark.range(1).select(
        inline(_struct_array_literal(rows, "license: string, text: string"))
    )
    return templates_df.select(
        "license", word_bigrams(col("text")).alias("bigrams")
    ).collect()


def _extract_passages(text: Column, bigram_filter: bytes, percent: int) -> Column:
    """Return each passage's bigram count (``size``) and the bigrams passing the filter (``known``)."""

    def is_known(bigram: Column) -> Column:
        slot = (crc32(bigram) % len(bigram_filter)).cast("int")
        return substring(lit(bigram_filter), slot + 1, 1) == b"\x01"

    def build_profile(bigrams: Column) -> Column:
        return struct(
            count(bigrams).alias("size"), F.filter(bigrams, is_known).alias("known")
        )

    def profile_passages(passages: Column) -> Column:
        return transform(
            passages, lambda passage: let(word_bigrams(passage), build_profile)
        )

    def mask_unrelated_line(line: Column, profile: Column) -> Column:
        return when(2 * count(profile.known) >= profile.size, line).otherwise("\n")

    def profile_candidates(lines: Column, line_profiles: Column) -> Column:
        blocks = split(
            array_join(zip_with(lines, line_profiles, mask_unrelated_line), " "), "\n"
        )
        paragraphs = split(text, r"\n[ \t\r]*\n")
        sentences = split(text, r"[.!?] |\n")
        candidates = concat(array(text), paragraphs, sentences, blocks)
        # The full text has at most the known bigrams of all lines plus one per line break, and at
        # least the unknown bigrams of any line. These bounds usually avoid tokenizing it again.
        max_known = count(flatten(line_profiles.known)) + F.size(lines)
        min_unknown = array_max(
            transform(
                line_profiles, lambda profile: profile.size - count(profile.known)
            )
        )
        pruned = when(200 * max_known < percent * (2 * max_known + min_unknown), text)
        remaining = array_except(candidates, array_append(lines, pruned))
        return concat(line_profiles, profile_passages(remaining))

    return let(
        split(text, "\n"),
        lambda lines: let(profile_passages(lines), partial(profile_candidates, lines)),
    )


def _best_match(passage: Column, catalog: list[Row], percent: int) -> Column:
    """Return the most similar ``license``, with its negated Dice score as ``rank``, or null."""
    rows = [template.asDict() for template in catalog]
    templates = _struct_array_literal(rows, "license: string, bigrams: array<string>")
    size, known = passage.size, passage.known

    def meets_threshold(overlap: Column, template_size: Column) -> Column:
        return 200 * overlap >= percent * (size + template_size)

    def may_match(template: Column) -> Column:
        template_size = count(template.bigrams)
        return meets_threshold(least(count(known), template_size), template_size)

    def match_template(template: Column) -> Column:
        template_size = count(template.bigrams)

        def score_overlap(overlap: Column) -> Column:
            rank = (-2 * overlap / (size + template_size)).alias("rank")
            match = struct(
                rank, template.license.alias("license"), overlap.alias("overlap")
            )
            return when(meets_threshold(overlap, template_size), match)

        return let(count(array_intersect(known, template.bigrams)), score_overlap)

    # The bound is highest for a template of exactly the known bigrams; this prunes most passages.
    any_may_match = (size > 0) & meets_threshold(count(known), count(known))
    return when(
        any_may_match,
        array_min(transform(F.filter(templates, may_match), match_template)),
    )
