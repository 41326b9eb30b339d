"""Validate point file lines and convert them to the state's point row schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    get,
    length,
    lit,
    min_by,
    regexp_extract_all,
    replace,
    right,
    size,
    struct,
    when,
)

from milepost.errors import LoadRejectedError
from milepost.functions.text import recode
from milepost.rules import ABE, AHS, CIP_CODES

# Point file fields, in order: column name, header, maximum width, verdict if too long.
FILE_FIELDS = (
    ("student_id", "StudentID", 9, "id_too_long"),
    ("type_text", "Type", 50, "type_too_long"),
    ("comp_point_id", "COMP_POINT_ID", 2, "point_too_long"),
    ("term", "Term", 5, "term_too_long"),
)
FIELD_NAMES = [name for name, *_ in FILE_FIELDS]

# IDs with this prefix may be any length and are truncated to their last _ID_WIDTH characters.
_ID_PREFIX, _ID_WIDTH = "D", 9

# Mappings from a line's Type to state codes, each followed by the default for other Types.
_CIP = {AHS: CIP_CODES[AHS], ABE: CIP_CODES[ABE]}
_OTHER_CIP = "1532010301"
_PROGRAM_CODE = {AHS: "7517", ABE: "8555"}
_OTHER_PROGRAM_CODE = "8500"
_POINT_TYPE = {AHS: "LS", ABE: "LA"}
_OTHER_POINT_TYPE = "LE"
_NON_APPRENTICE_CODE = "Z"

HEADER = "header"
OK = "ok"
MALFORMED = "malformed"
NOT_READ = "not_read"
BAD_LINE_END = "bad_line_end"
EMPTY = "empty"
REFUSED = "refused"
ACCEPTED = "accepted"

SENT_POINT_KEY = ["stdnt_id", "cip_cd", "comp_point_id"]
POINT_COLUMNS = [
    "stdnt_id",
    "comp_point_ty",
    "cip_cd",
    "comp_point_id",
    "trm_yr_rptd",
    "apprentice_yn",
    "pgm_cd",
]

# Possessive quantifiers keep matching linear and avoid stack overflows on lines of any length.
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,"]*+),'


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def _normalize_student_id() -> Column:
    raw_id = col("student_id")
    return when(raw_id.startswith(_ID_PREFIX), right(raw_id, lit(_ID_WIDTH))).otherwise(
        raw_id
    )


def _field_width_status() -> Column:
    """Return the verdict for the first field that exceeds its maximum width, or ``OK``."""
    normalized = {name: col(name) for name in FIELD_NAMES} | {
        "student_id": _normalize_student_id()
    }
    width_errors = (
        when(length(normalized[name]) > max_width, verdict)
        for name, _, max_width, verdict in FILE_FIELDS
    )
    return coalesce(*width_errors, lit(OK))


def validate_field_widths(df: DataFrame) -> DataFrame:
    """Add a ``verdict`` like ``validate_lines``, for rows already parsed into the four fields."""
    return df.toDF(*FIELD_NAMES).withColumn("verdict", _field_width_status())


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``verdict`` and its four unquoted fields, which are null if it is malformed.

    A field must either contain no commas or quotes, or be fully quoted with inner quotes doubled.
    Whitespace is not trimmed. Line 1 is treated as the header regardless of content. For lines read
    from files, any read error in ``fault`` takes precedence as the verdict.
    """
    raw_fields = regexp_extract_all(
        concat("line_text", lit(",")), lit(_CSV_FIELD_PATTERN)
    )
    is_fully_parsed = array_join("parts", ",") == col("line_text")
    fields = {
        name: when(col("well_formed"), _unquote(get("parts", index)))
        for index, name in enumerate(FIELD_NAMES)
    }
    verdict = coalesce(
        *_existing_columns(lines, "fault"),
        when(col("line_no") == 1, HEADER).when(~col("well_formed"), MALFORMED),
        _field_width_status(),
    )
    return (
        # Wrap the parse in a generator so predicate pushdown does not repeat it in every filter.
        lines.withColumn("parts", explode(array(raw_fields)))
        .withColumn(
            "well_formed", (size("parts") == len(FIELD_NAMES)) & is_fully_parsed
        )
        .withColumns(fields)
        .withColumn("verdict", verdict)
        .drop("parts", "well_formed", "fault")
    )


def is_invalid_line() -> Column:
    """Check whether a validated line prevents its file from loading."""
    return ~col("verdict").isin(HEADER, OK)


def _existing_columns(df: DataFrame, *names: str) -> list[str]:
    return [name for name in names if name in df.columns]


def get_invalid_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that would fail the import, with their raw text and verdict."""
    return validated_lines.filter(is_invalid_line()).drop(*FIELD_NAMES)


def to_line_counts(validated_lines: DataFrame) -> DataFrame:
    """Convert each validated line to a row of counts for ``aggregate_file_statuses``."""
    is_invalid = is_invalid_line()
    return validated_lines.select(
        *_existing_columns(validated_lines, "file_id", "file_path"),
        (col("verdict") != HEADER).cast("long").alias("data_lines"),
        is_invalid.cast("long").alias("bad_lines"),
        when(is_invalid, col("line_no")).alias("first_bad_line"),
        when(is_invalid, col("verdict")).alias("first_verdict"),
    )


def aggregate_file_statuses(line_counts: DataFrame) -> DataFrame:
    """Sum per-line or partially aggregated counts and derive each file's load status."""
    status = (
        when(F.sum("data_lines") == 0, EMPTY)
        .when(F.sum("bad_lines") > 0, REFUSED)
        .otherwise(ACCEPTED)
    )
    return line_counts.groupBy(
        *_existing_columns(line_counts, "file_id", "file_path")
    ).agg(
        status.alias("status"),
        F.sum("data_lines").alias("data_lines"),
        F.sum("bad_lines").alias("bad_lines"),
        F.min("first_bad_line").alias("first_bad_line"),
        min_by("first_verdict", "first_bad_line").alias("first_verdict"),
    )


def to_point_rows(validated_lines: DataFrame) -> DataFrame:
    """Convert valid lines to rows of the recalculated-points table, keeping any lineage columns."""
    type_text = col("type_text")
    # Only the point type mapping ignores the suffix in values such as ABE-MA.
    base_type = when(type_text.startswith(ABE), ABE).otherwise(type_text)
    return validated_lines.filter(col("verdict") == OK).select(
        *_existing_columns(
            validated_lines, "file_id", "line_no", "received_at", "program"
        ),
        _normalize_student_id().alias("stdnt_id"),
        recode(base_type, _POINT_TYPE, _OTHER_POINT_TYPE).alias("comp_point_ty"),
        recode(type_text, _CIP, _OTHER_CIP).alias("cip_cd"),
        "comp_point_id",
        col("term").alias("trm_yr_rptd"),
        lit(_NON_APPRENTICE_CODE).alias("apprentice_yn"),
        recode(type_text, _PROGRAM_CODE, _OTHER_PROGRAM_CODE).alias("pgm_cd"),
    )


def to_point_rows_strict(validated_lines: DataFrame) -> DataFrame:
    """Apply ``to_point_rows`` to a batch, raising ``LoadRejectedError`` if any line is invalid."""
    context_cols = _existing_columns(
        validated_lines, "file_path", "line_no", "student_id", "comp_point_id"
    )
    if (
        invalid_row := validated_lines.filter(is_invalid_line())
        .select(*context_cols, "verdict")
        .orderBy(*context_cols)
        .first()
    ):
        raise LoadRejectedError(
            ", ".join(
                f"{name} {value!r}" for name, value in invalid_row.asDict().items()
            )
        )
    return to_point_rows(validated_lines)


def get_point_type(program: str | None) -> str:
    """Return the point type that the import assigns to a programme."""
    return _POINT_TYPE.get(program, _OTHER_POINT_TYPE)


def point_type_from_cip(cip_cd: Column) -> Column:
    """Map a programme's CIP code to the point type that the import assigns."""
    type_by_cip = {
        CIP_CODES[program]: point_type for program, point_type in _POINT_TYPE.items()
    }
    return recode(cip_cd, type_by_cip, _OTHER_POINT_TYPE)


def to_point_file_layout(awards: DataFrame) -> DataFrame:
    """Select the award columns and rename them to the point file headers."""
    headers = [header for _, header, *_ in FILE_FIELDS]
    return awards.select("stdnt_id", "program", "lcp", "run_term").toDF(*headers)


def get_latest_points(points: DataFrame) -> DataFrame:
    """Return the most recently received row and the total ``times_sent`` for each point.

    The result can be re-aggregated with newer rows, so files can be batched in any way.
    """
    record = struct(
        "received_at", "file_id", "line_no", "comp_point_ty", "pgm_cd", "trm_yr_rptd"
    )
    return (
        points.groupBy(*SENT_POINT_KEY)
        .agg(F.max(record).alias("latest"), F.sum("times_sent").alias("times_sent"))
        .select(*SENT_POINT_KEY, "latest.*", "times_sent")
    )
