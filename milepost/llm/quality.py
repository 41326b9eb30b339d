"""Rule-based quality filtering: a table of thresholds, compiled into one Spark projection.

Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored. The default
thresholds follow the published heuristics of Rae et al. (2021), relaxed for languages with longer
words than English.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    flatten,
    get,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    trim,
    try_divide,
    when,
)

from milepost.errors import InvalidRequestError
from milepost.llm.documents import select_id_and_text
from milepost.llm.expressions import count, let, ngrams

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on that the this to was with
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    als auf das dem den der die ein eine für im ist mit nicht sich und von zu
    al con del el es las lo los no para por se su una y
    """.split())

# Maps each measure to its (numerator, denominator) counts; a raw count has no denominator.
MEASURES = {
    "words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Requires a document's measure to be between ``low`` and ``high``, inclusive.

    A ratio with a zero denominator is null and never fails a rule.
    """

    measure: str
    low: float = float("-inf")
    high: float = float("inf")

    def __post_init__(self):
        if self.measure not in MEASURES:
            raise InvalidRequestError(
                f"{self.measure} is none of {', '.join(MEASURES)}"
            )

    def is_failed(self, counts: Column) -> Column:
        numerator, denominator = MEASURES[self.measure]
        value = (
            try_divide(counts[numerator], counts[denominator])
            if denominator
            else counts[numerator]
        )
        return ~value.between(self.low, self.high)


MIN_WORDS = 50
DEFAULT_RULES = (
    QualityRule("words", low=MIN_WORDS, high=100_000),
    QualityRule("mean_word_length", low=3, high=12),
    QualityRule("symbols_per_word", high=0.1),
    QualityRule("stop_word_share", low=0.06),
    QualityRule("repeated_word_share", high=0.5),
    QualityRule("capital_share", high=0.2),
    QualityRule("duplicate_line_share", high=0.3),
    QualityRule("bullet_line_share", high=0.9),
    QualityRule("ellipsis_line_share", high=0.3),
    QualityRule("words_per_line", low=3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the counts used by ``MEASURES``, ``failed_rules`` and ``kept`` per row.

    A null or blank text has all counts 0, so it can only fail a minimum word count. Rows are
    processed independently without a shuffle, so duplicate rows and null ids do not affect the
    results. Empty input gives empty output. Each text is held in memory, at about 300 bytes per word.
    """

    def evaluate_rules(counts: Column) -> Column:
        names = dict.fromkeys(
            name for pair in MEASURES.values() for name in pair if name
        )
        failed = _failed_rules(counts, rules)
        return struct(
            *(counts[name].alias(name) for name in names),
            failed.alias("failed_rules"),
            (F.size(failed) == 0).alias("kept"),
        )

    assessment = array(let(_counts(stop_words), evaluate_rules))
    return select_id_and_text(docs).select("doc_id", inline(assessment))


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, preserving all input columns."""
    return docs.filter(
        let(
            _counts(stop_words),
            lambda counts: F.size(_failed_rules(counts, rules)) == 0,
        )
    )


def _failed_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    names = array(*(when(rule.is_failed(counts), rule.measure) for rule in rules))
    return F.filter(names.cast("array<string>"), lambda name: name.isNotNull())


def _counts(stop_words: Collection[str]) -> Column:
    text = coalesce(col("text").cast("string"), lit(""))

    def compute_counts(parts: Column) -> Column:
        words, lines = parts.words, parts.lines
        without_symbols = text
        for symbol in _SYMBOLS:
            without_symbols = replace(without_symbols, lit(symbol))
        stop_word_forms = sorted(
            {form for word in stop_words for form in (word, word.capitalize())}
        )
        counts = {
            "n_words": count(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": octet_length(text) - octet_length(without_symbols),
            "n_stop_words": count(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_capitals": count(regexp_extract_all(text, lit(r"\p{Lu}"), 0)),
            "n_lines": count(lines),
            "n_dup_lines": count(lines) - count(array_distinct(lines)),
            "n_bullet_lines": count(F.filter(lines, _is_bullet)),
            "n_ellipsis_lines": count(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: _strip_whitespace(line) != "")
    return let(struct(words.alias("words"), lines.alias("lines")), compute_counts)


def _strip_whitespace(line: Column) -> Column:
    return trim(line, lit(" \t\n\v\f\r"))


def _is_bullet(line: Column) -> Column:
    return substring(_strip_whitespace(line), 1, 1).isin("-", "*", "•")


def _ends_with_ellipsis(line: Column) -> Column:
    return let(
        _strip_whitespace(line),
        lambda stripped: stripped.endswith("...") | stripped.endswith("…"),
    )


def _count_repeated_ngram_words(words: Column, size: int = 3) -> Column:
    """Count the words covered by n-grams of ``size`` words that occur more than once in the text.

    Sorting makes duplicate n-grams adjacent, which avoids quadratic cost on long texts.
    """

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            previous = get(sorted_ngrams, index - 1)
            following = get(sorted_ngrams, index + 1)
            return (ngram.words == previous.words) | (ngram.words == following.words)

        duplicates = F.filter(sorted_ngrams, is_duplicate)
        positions = transform(
            duplicates, lambda ngram: sequence(ngram.start, ngram.start + size - 1)
        )
        return count(array_distinct(flatten(positions)))

    def count_from_ngrams(word_ngrams: Column) -> Column:
        indexed = transform(
            word_ngrams,
            lambda ngram, index: struct(ngram.alias("words"), index.alias("start")),
        )
        all_distinct = F.size(array_distinct(word_ngrams)) == F.size(word_ngrams)
        return when(all_distinct, 0).otherwise(
            let(sort_array(indexed), count_covered_words)
        )

    return let(ngrams(words, size), count_from_ngrams)
