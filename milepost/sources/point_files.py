"""Readers for delimited point files, whether maintained manually or exported by a term run."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    decode,
    greatest,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    timestamp_micros,
    timestamp_millis,
    translate,
    unix_micros,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)

from milepost.operators.file_framing import (
    LINE_END,
    has_unread_bytes,
    strip_quoted_text,
)
from milepost.operators.importing import BAD_LINE_END, FIELD_NAMES, NOT_READ
from milepost.operators.ordering import with_row_number_and_lead
from milepost.sources.files import FileSystem
from milepost.sources.scratch import materialize, materialize_to_parquet
from milepost.sources.tables import Table

# A file without CRLF line endings is read as one line. Lines over this limit are not loaded.
_MAX_LINE_BYTES = 16 * 2**20
_MAX_LINE_SETTING = "mapreduce.input.linerecordreader.line.maxlength"

_FILE_LISTING_SCHEMA = pa.schema(
    {"uri": pa.string(), "size": pa.int64(), "changed_ms": pa.int64()}
)
_VERSIONS_SCHEMA = (
    "file_path string, version int, content_id bigint, received_at timestamp"
)
# The success markers and checksum files that Hadoop writes alongside data files.
_METADATA_FILE_PATTERN = r"/(_SUCCESS|\.[^/]*\.crc)\z"

# Spark decodes Latin-1 but not code page 1252. The two differ only in these bytes.
_CP1252_SPECIFIC_BYTES = bytes(range(0x80, 0xA0))


def _decode_cp1252(line: Column) -> Column:
    return translate(
        decode(line, "ISO-8859-1"),
        _CP1252_SPECIFIC_BYTES.decode("latin-1"),
        _CP1252_SPECIFIC_BYTES.decode("cp1252", errors="replace"),
    )


def read_binary_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read CRLF-delimited lines as ``bytes``.

    ``split`` and ``place`` give the line order within each ``file_path``.
    """
    reader = spark.read.option(_MAX_LINE_SETTING, _MAX_LINE_BYTES)
    return reader.text(str(location), lineSep=LINE_END).select(
        _normalize_path(col("_metadata.file_path")).alias("file_path"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        col("value").cast("binary").alias("bytes"),
    )


def read_point_files(spark: SparkSession, location: str) -> DataFrame:
    """Read CRLF-delimited lines from a file, directory or glob.

    The result has the ``import_lines`` columns plus ``file_path`` and ``fault``. ``file_id`` is a
    hash of the file's path and numbered lines, and ``received_at`` is its modification time. Large
    files are split across tasks; their lines are numbered by split, then by position within the
    split. An empty file yields only an empty header line.

    No data is dropped silently. A line with a bare CR or LF, except inside quotes on a data line,
    has the fault ``bad_line_end``. A file whose line lengths do not add up to its size gets a
    line 0 with the fault ``not_read``: either it has 16 MB without a CRLF, or Spark skips it
    because it is in a subdirectory or its name starts with ``_`` or ``.``.
    """
    lines_df = read_binary_lines(spark, location).select(
        "file_path", "split", "place", _decode_cp1252(col("bytes")).alias("line_text")
    )
    numbered_df = materialize(
        with_row_number_and_lead(lines_df, ["file_path"], ["split", "place"]).select(
            "file_path", col("position").alias("line_no"), "line_text"
        )
    )
    files_df = materialize_to_parquet(
        _reconcile_files(list_files(spark, location), numbered_df)
    )
    placeholders_df = files_df.filter(col("unread") | isnull("digest")).select(
        "file_path", (~col("unread")).cast("long"), lit("")
    )
    return (
        numbered_df.union(placeholders_df)
        .join(files_df, "file_path")
        .select(
            "file_id",
            "line_no",
            "received_at",
            "line_text",
            "file_path",
            _detect_read_error(),
        )
    )


def _reconcile_files(listing_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Add each listed file's ID and flag files with bytes not accounted for by the lines read."""
    read_stats_df = lines_df.groupBy("file_path").agg(
        bit_xor(xxhash64("line_no", "line_text")).alias("digest"),
        F.sum(length("line_text") + len(LINE_END)).alias("bytes"),
    )
    is_incomplete = has_unread_bytes(col("size"), col("bytes"))
    file_id = xxhash64(
        "file_path", zeroifnull("digest"), when(is_incomplete, col("size"))
    )
    return listing_df.join(read_stats_df, "file_path", "left").withColumns(
        {"unread": is_incomplete, "file_id": file_id}
    )


def _detect_read_error() -> Column:
    line_no = col("line_no")
    text = col("line_text")
    unquoted = when(line_no == 1, text).otherwise(strip_quoted_text(text))
    error_code = when(line_no == 0, NOT_READ).when(
        unquoted.rlike(r"[\r\n]"), BAD_LINE_END
    )
    return error_code.alias("fault")


def assign_file_versions(lines_df: DataFrame, history: Table) -> DataFrame:
    """Assign each line from ``read_point_files`` the ID and timestamp of its file version.

    Content that differs from the path's latest version is appended to ``history`` as a new version,
    even if it matches an earlier one. Each version's ``received_at`` is always later than the
    previous version's, so a file restored with its old modification time still takes precedence.
    """
    history.create_if_missing(_VERSIONS_SCHEMA)
    history_df = history.read()
    latest_df = history_df.groupBy("file_path").agg(
        F.max(struct("version", "content_id", "received_at")).alias("last")
    )
    last_version = col("last")
    content_id = col("file_id")
    min_received_at = timestamp_micros(unix_micros(last_version.received_at) + 1)
    next_version = struct(
        (zeroifnull(last_version.version) + 1).alias("version"),
        content_id.alias("content_id"),
        greatest("received_at", min_received_at).alias("received_at"),
    )
    is_new = ~content_id.eqNullSafe(last_version.content_id)
    current_df = materialize_to_parquet(
        lines_df.filter(col("line_no") <= 1)
        .select("file_path", "file_id", "received_at")
        .distinct()
        .join(latest_df, "file_path", "left")
        .withColumn("current", when(is_new, next_version).otherwise(last_version))
        .select("file_path", "current.*", is_new.alias("is_new"))
    )
    if not (new_versions_df := current_df.filter("is_new")).isEmpty():
        history.append(new_versions_df.select(history_df.columns))
    versioned_id = when(col("version") > 1, xxhash64("content_id", "version"))
    versioned_df = current_df.withColumn(
        "file_id", coalesce(versioned_id, "content_id")
    )
    return (
        lines_df.drop("file_id", "received_at")
        .join(versioned_df, "file_path")
        .select(lines_df.columns)
    )


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List each ``file_path`` with ``received_at`` and ``size``, including files Spark skips."""
    files = FileSystem(spark, str(location)).files(str(location))
    listing_df = spark.createDataFrame(
        pa.Table.from_pylist(list(files), _FILE_LISTING_SCHEMA)
    )
    return listing_df.filter(~col("uri").rlike(_METADATA_FILE_PATTERN)).select(
        _normalize_path(col("uri")).alias("file_path"),
        timestamp_millis("changed_ms").alias("received_at"),
        "size",
    )


def _normalize_path(uri: Column) -> Column:
    """Normalize a file URI by removing an empty authority and percent-decoding it."""
    return url_decode(replace(regexp_replace(uri, ":///", ":/"), lit("+"), lit("%2B")))


def read_exported_points(spark: SparkSession, folder: str) -> DataFrame:
    """Read the four fields of point files exported by this library.

    These files are known to be well formed, and use UTF-8 to preserve every character of an ID.
    """
    return spark.read.csv(
        folder,
        schema=", ".join(f"{name} string" for name in FIELD_NAMES),
        header=True,
        escape='"',
        multiLine=True,
        mode="FAILFAST",
    ).fillna("")
