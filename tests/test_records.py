"""Tests for the source table readers and the term calendar."""

import pytest
from pyspark.sql.functions import lit

from milepost.errors import InvalidRequestError, SchemaMismatchError
from milepost.sources.records import FolderReader, InMemoryReader, open_source
from milepost.sources.schemas import SCHEMAS
from tests.college import College


@pytest.fixture(scope="module")
def records(spark, tmp_path_factory):
    college = College()
    college.rows["term_xwalk"].reverse()
    return open_source(spark, college.write(tmp_path_factory.mktemp("records")))


def test_schema_check_reports_missing_column_and_type_mismatch(
    spark, records, tmp_path
):
    invalid_df = (
        records.raw("class_log").drop("ref_num").withColumn("log_date", lit("today"))
    )
    invalid_df.write.parquet(f"{tmp_path}/class_log.parquet")
    with pytest.raises(
        SchemaMismatchError, match="ref_num is missing; log_date is string, not int"
    ):
        FolderReader(spark, str(tmp_path)).check("class_log")


def test_reader_conforms_types_casing_and_extra_columns_to_declared_schema(spark):
    input_df = spark.sql(
        "SELECT 1 x, '9M' FORM, 'MA' Subtest, 1L lower_range, 2S upper_range"
    )
    ranges_df = InMemoryReader(spark, {"form_ranges": input_df}).raw("form_ranges")
    assert ranges_df.schema.simpleString() == SCHEMAS["form_ranges"].simpleString()


def test_scan_pushes_down_padded_string_filters_and_prunes_columns(records, capsys):
    records.classes(["20171"], active_only=True).select("stdnt_id").explain("formatted")
    plan = capsys.readouterr().out
    assert "StringStartsWith(eff_trm,20171)" in plan
    assert "StringStartsWith(trnsctn_ty,A)" in plan
    assert (
        "ReadSchema: struct<stdnt_id:string,eff_trm:string,trnsctn_ty:string>" in plan
    )


def test_calendar_is_sorted_regardless_of_input_order(records):
    summer = records.calendar["20163"]
    assert (summer.next_term, str(summer.next_begin_date)) == ("20171", "2016-08-22")
    assert (summer.reporting_year, summer.carries_to) == (2016, "20182")
    assert records.calendar.run_terms("20163", "20172") == ["20163", "20171", "20172"]
    assert records.calendar.run_terms("20181") == ["20181", "20182"]


@pytest.mark.parametrize(
    "first, last", [("20172", "20171"), ("20171", "20183"), ("20174", None)]
)
def test_run_terms_rejects_reversed_unfinished_and_unknown_ranges(records, first, last):
    with pytest.raises(InvalidRequestError):
        records.calendar.run_terms(first, last)
