"""Tests that the framing report detects encodings and line endings and matches import rejections.

All files are synthetic, and most are deliberately malformed.
"""

import random
import re

from pyspark.sql.functions import substring_index

from milepost.cli import main
from milepost.plans.imports import point_file_framing
from milepost.sources import point_files
from milepost.sources.outputs import Outputs
from tests.college import HEADER
from tests.results import to_row_counts, rows

ASCII_CSV = f"{HEADER}\r\nS1,AHS,A,20171\r\n"
NON_ASCII_CSV = f"{ASCII_CSV}S2,café – 5€,A,20171\r\n"


def deliver(folder, contents):
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def strip_directory(df):
    return df.withColumn("file_path", substring_index("file_path", "/", -1))


def test_classifies_encodings_and_line_endings(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(point_files, "_MAX_LINE_BYTES", 500)
    lf_csv, cr_csv = (
        ASCII_CSV.replace("\r\n", line_ending).encode() for line_ending in "\n\r"
    )
    cases = {
        "proper": (NON_ASCII_CSV.encode("cp1252"), "CRLF", "CP1252", "ok", False),
        "empty": (b"", "none", "ASCII", "ok", False),
        "marked": (ASCII_CSV.encode("utf-8-sig"), "CRLF", "ASCII", "ok", False),
        "quoted": (
            f'{ASCII_CSV}S2,"a\nb",A,20171\r\n'.encode(),
            "CRLF",
            "ASCII",
            "ok",
            False,
        ),
        "utf8": (NON_ASCII_CSV.encode(), "CRLF", "UTF-8", "wrong_encoding", False),
        "utf16": (
            ASCII_CSV.encode("utf-16"),
            "mixed",
            "UTF-16",
            "wrong_encoding",
            True,
        ),
        "unmarked": (
            ASCII_CSV.encode("utf-16-be"),
            "mixed",
            "UTF-16",
            "wrong_encoding",
            True,
        ),
        "unix": (lf_csv, "LF", "ASCII", "bad_line_end", True),
        "mac": (cr_csv, "CR", "ASCII", "bad_line_end", True),
        "appended": (
            ASCII_CSV.encode() + lf_csv,
            "mixed",
            "ASCII",
            "bad_line_end",
            True,
        ),
        "cut": (ASCII_CSV[:-4].encode(), "CRLF", "ASCII", "cut_short", False),
        "marked_cut": (
            ASCII_CSV[:-4].encode("utf-8-sig"),
            "CRLF",
            "ASCII",
            "cut_short",
            False,
        ),
        "long_unix": (lf_csv * 100, None, None, "not_read", True),
        "_hidden": (ASCII_CSV.encode(), None, None, "not_read", True),
    }
    folder = deliver(tmp_path, {name: case[0] for name, case in cases.items()})
    report_df = strip_directory(point_file_framing(spark, folder))
    assert rows(
        report_df, "file_path", "line_ends", "encoding", "finding", "refused"
    ) == to_row_counts(*((name, *case[1:]) for name, case in cases.items()))


def compute_expected_counts(content):
    header, *lines = content.split(b"\r\n")
    unquoted = header + b"".join(re.sub(b'"[^"]*"', b"", line) for line in lines)
    ends_mid_line = content[-1:] not in (b"", b"\r", b"\n")
    return (
        len(content),
        len(lines),
        unquoted.count(b"\n"),
        unquoted.count(b"\r"),
        ends_mid_line,
    )


def test_files_split_across_partitions_have_exact_counts_and_match_import_rejections(
    spark, tmp_path
):
    rng = random.Random(3)
    tokens = [b"S1,AHS", b"\xe9", b'"', b"\r\n", b"\n", b"\r"]
    weights = [30, 3, 8, 20, 1, 1]
    contents = {
        f"{index}.csv": b"".join(
            rng.choices(tokens, weights, k=rng.choice([2, 9, 30, 150]))
        )
        for index in range(40)
    }
    folder = deliver(tmp_path, contents)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    report_df = strip_directory(point_file_framing(session, folder))
    assert rows(
        report_df, "file_path", "size", "crlf", "bare_lf", "bare_cr", "ends_mid_line"
    ) == to_row_counts(
        *(
            (name, *compute_expected_counts(content))
            for name, content in contents.items()
        )
    )
    rejected_files = rows(report_df.filter("refused"), "file_path")
    invalid_df = strip_directory(point_files.read_point_files(spark, folder)).filter(
        "fault IS NOT NULL"
    )
    assert 5 < len(rejected_files) < 35 and set(rejected_files) == set(
        rows(invalid_df, "file_path")
    )


def test_empty_folder_returns_no_rows(spark, tmp_path):
    assert point_file_framing(spark, str(tmp_path)).isEmpty()


def test_cli_writes_report(spark, tmp_path):
    folder = deliver(tmp_path / "in", {"points.csv": NON_ASCII_CSV.encode()})
    assert (
        main(
            [
                "point_file_framing",
                "--source",
                folder,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    stored_df = (
        Outputs(spark, tmp_path / "out").table("results/point_file_framing").read()
    )
    assert rows(strip_directory(stored_df), "file_path", "finding") == to_row_counts(
        ("points.csv", "wrong_encoding")
    )
