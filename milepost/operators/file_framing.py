"""Detect the line endings, encoding and truncation of delimited files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    bool_or,
    col,
    count,
    decode,
    get,
    is_valid_utf8,
    length,
    lit,
    max_by,
    min_by,
    nvl,
    regexp_count,
    regexp_replace,
    size,
    struct,
    when,
    zeroifnull,
)

from milepost.operators.importing import BAD_LINE_END, NOT_READ, OK

LINE_END = "\r\n"
WRONG_ENCODING = "wrong_encoding"
CUT_SHORT = "cut_short"

# The line reader skips a byte order mark of this length.
_BOM_BYTES = 3
_LINE_END_COUNT_COLUMNS = {"CRLF": "crlf", "LF": "bare_lf", "CR": "bare_cr"}


def strip_quoted_text(line: Column) -> Column:
    """Remove quoted text from a data line, since line breaks inside quotes are not terminators."""
    return regexp_replace(line, '"[^"]*+"', "")


def has_unread_bytes(file_size: Column, bytes_read: Column) -> Column:
    """Check whether a file is larger than the lines read from it, including their terminators.

    ``bytes_read`` is null if no lines were read.
    """
    return file_size > zeroifnull(bytes_read + _BOM_BYTES)


def detect_file_framing(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Profile each file in a listing of ``file_path`` and ``size`` from its undecoded lines.

    ``lines`` holds the ``bytes`` between CRLFs, ordered by ``split`` and ``place``. Lines are
    aggregated map-side, so only one row per split is shuffled, regardless of file size.

    ``finding`` is the first match among ``not_read``, ``wrong_encoding``, ``bad_line_end``,
    ``cut_short`` and ``ok``. All line-derived metrics are null for a file that was not fully read.
    An empty file has no line endings and is ``ok``.
    """
    file_size = col("size")
    bytes_read = col("read")
    is_partial_read = has_unread_bytes(file_size, bytes_read)
    # Every line was counted with a CRLF, so an unterminated last line inflates the byte count.
    missing_final_crlf = nvl(
        (file_size - bytes_read + len(LINE_END)).isin(0, _BOM_BYTES), lit(False)
    )
    metrics = {
        "crlf": zeroifnull("lines") - missing_final_crlf.cast("long"),
        "bare_lf": zeroifnull("bare_lf"),
        "bare_cr": zeroifnull("bare_cr"),
        "encoding": _detect_encoding(),
        "ends_mid_line": missing_final_crlf & ~col("ends_in_break"),
    }
    has_bare_endings = col("bare_lf") + col("bare_cr") > 0
    finding = (
        when(is_partial_read, NOT_READ)
        .when(col("encoding").startswith("UTF"), WRONG_ENCODING)
        .when(has_bare_endings, BAD_LINE_END)
        .when(col("ends_mid_line"), CUT_SHORT)
        .otherwise(OK)
    )
    return (
        listing.join(_aggregate_line_stats(lines), "file_path", "left")
        .withColumns(
            {name: when(~is_partial_read, value) for name, value in metrics.items()}
        )
        .select(
            "file_path",
            "size",
            *metrics,
            when(~is_partial_read, _detect_line_endings()).alias("line_ends"),
            finding.alias("finding"),
            (is_partial_read | has_bare_endings).alias("refused"),
        )
    )


def _aggregate_line_stats(lines: DataFrame) -> DataFrame:
    text = col("text")
    line_order = struct("split", "place")

    def count_bare_endings(terminator: str) -> Column:
        """Count unquoted terminators, plus quoted ones in the header, which may span the file."""
        unquoted_count = regexp_count(strip_quoted_text(text), lit(terminator))
        return F.sum(unquoted_count) + min_by(
            regexp_count(text, lit(terminator)) - unquoted_count, line_order
        )

    return (
        lines.withColumn("text", decode("bytes", "ISO-8859-1"))
        .groupBy("file_path")
        .agg(
            count("*").alias("lines"),
            F.sum(length("bytes") + len(LINE_END)).alias("read"),
            count_bare_endings("\n").alias("bare_lf"),
            count_bare_endings("\r").alias("bare_cr"),
            max_by(text.rlike(r"[\r\n]\x00?\z"), line_order).alias("ends_in_break"),
            min_by(
                text.rlike(r"\A(\xFF\xFE|\xFE\xFF|.?\x00[^\x00]\x00)"), line_order
            ).alias("wide"),
            bool_or(text.rlike(r"[^\x00-\x7F]")).alias("beyond_ascii"),
            bool_and(is_valid_utf8(col("bytes").cast("string"))).alias("valid_utf8"),
        )
    )


def _detect_encoding() -> Column:
    """Infer the file encoding, relying on accented CP1252 text rarely being valid UTF-8."""
    non_ascii_encoding = when(col("valid_utf8"), "UTF-8").otherwise("CP1252")
    return (
        when(col("wide"), "UTF-16")
        .when(col("beyond_ascii"), non_ascii_encoding)
        .otherwise("ASCII")
    )


def _detect_line_endings() -> Column:
    labels = (
        when(col(count_col) > 0, name)
        for name, count_col in _LINE_END_COUNT_COLUMNS.items()
    )
    endings = array_compact(array(*labels))
    return when(size(endings) > 1, "mixed").otherwise(nvl(get(endings, 0), lit("none")))
