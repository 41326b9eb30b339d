"""Source extract ingestion: typed loads and pre-run validation."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from milepost.functions.text import isin_padded
from milepost.operators import validation
from milepost.parallel import run_concurrently
from milepost.rules import ADD
from milepost.sources.outputs import Location, Outputs
from milepost.sources.records import Source, open_source


def class_table_load(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    terms: Sequence[str] = (),
) -> DataFrame:
    """Load the class extract into ``classes``, typed, deduplicated and partitioned by term.

    ``copies`` counts each row's occurrences. Only the partitions for ``terms`` are overwritten,
    defaulting to all calendar terms. Rows with unknown terms are written unchanged to
    ``quarantine/unknown_term_classes``. Returns the full table.
    """
    reader = open_source(spark, source)
    outputs = Outputs(spark, output)
    calendar = reader.calendar
    terms_to_load = [calendar[term].term for term in terms or calendar.terms]
    classes = reader.classes(terms_to_load)

    unknown_term_rows = reader.raw("class_enrollments").filter(
        ~isin_padded("eff_trm", calendar.terms)
    )
    outputs.table("quarantine/unknown_term_classes").replace(unknown_term_rows)
    table = outputs.table("classes")
    deduplicated = classes.groupBy(*classes.columns).agg(count("*").alias("copies"))
    table.replace_partitions(deduplicated, "term", terms_to_load)
    return table.read()


def source_validation(
    spark: SparkSession, source: Source, output: Location = None
) -> DataFrame:
    """Count the source rows that a run would drop or fail on, per table and rule.

    All schemas are validated before anything is written. Invalid rows overwrite
    ``quarantine/<table>``, and the counts overwrite ``validation_report``.
    """
    reader = open_source(spark, source)
    outputs = Outputs(spark, output)
    calendar = reader.calendar
    checks = {
        "class_enrollments": validation.validate_classes(
            reader.raw("class_enrollments"),
            reader.log([ADD]),
            reader.lookup("course_versions"),
            calendar,
        ),
        "class_log": validation.validate_log(reader.raw("class_log"), reader.classes()),
        "subtests": validation.validate_tests(reader.raw("subtests")),
        "reported_classes": validation.validate_reports(
            reader.raw("reported_classes"), calendar
        ),
        "reported_points": validation.validate_reports(
            reader.raw("reported_points"), calendar
        ),
    }

    def quarantine_and_count(table: str) -> DataFrame:
        rules, invalid_rows = checks[table]
        quarantined = outputs.table(f"quarantine/{table}").replace(invalid_rows)
        return validation.build_violation_counts(
            table, rules, reader.raw(table), quarantined
        )

    violation_counts = run_concurrently(
        spark, *(partial(quarantine_and_count, table) for table in checks)
    )
    report = validation.aggregate_rule_counts(
        reduce(DataFrame.unionByName, violation_counts)
    )
    return outputs.table("validation_report").replace(report)
