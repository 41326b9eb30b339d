"""Tests for atomic table writes, CSV exports and storage locations."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from milepost.errors import DuplicateKeyError, StorageError
from milepost.sources.outputs import Outputs
from milepost.sources.reports import Journal
from milepost.sources.scratch import new_scratch_path, get_checkpoint_dir
from milepost.sources.tables import CsvExport, KeyedTable, Table
from tests.results import to_row_counts, rows


@pytest.fixture
def pairs(spark):
    def create_df(*values):
        values_sql = ", ".join(map(repr, values))
        return spark.sql(
            f"SELECT * FROM VALUES {values_sql} AS pairs(key, value)"
        ).coalesce(1)

    return create_df


def test_reads_have_snapshot_isolation(spark, pairs, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(pairs(("a", 1)))
    snapshot_df = table.read()
    table.replace(pairs(("b", 2)))
    assert rows(snapshot_df) == to_row_counts(("a", 1))
    assert rows(table.read()) == to_row_counts(("b", 2))


def test_failed_or_rejected_write_leaves_table_unchanged(spark, pairs, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(pairs(("a", 1)))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            pairs(("b", 2)).withColumn("x", raise_error("made-up failure").cast("int"))
        )
    with pytest.raises(DuplicateKeyError, match="'key': 'b'"):
        table.replace(pairs(("b", 2), ("b", 3)), unique_by=["key"])
    assert rows(table.read()) == to_row_counts(("a", 1))


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    spark, pairs, tmp_path
):
    table = Table(spark, tmp_path)
    table.replace(pairs(("01", 1), ("02", 2), ("03", 3)), partition_by="key")
    table.replace_partitions(pairs(("02", 20), ("01", 10)), "key", ["02", "03"])
    assert rows(table.read()) == to_row_counts(("01", 1), ("02", 20))


def test_read_is_empty_for_cleared_table_and_raises_for_unwritten_table(
    spark, pairs, tmp_path
):
    table = Table(spark, tmp_path)
    table.clear()
    with pytest.raises(StorageError):
        table.read()
    table.replace(pairs(("a", 1)))
    table.clear()
    assert table.read().columns == ["key", "value"]
    assert table.read().isEmpty()


def test_append_is_idempotent_per_batch_id(spark, pairs, tmp_path):
    table = Table(spark, tmp_path)
    for batch_id in (0, 0, 1, 0):
        table.append(pairs(("a", batch_id)), batch_id)
    assert rows(table.read()) == to_row_counts(("a", 0), ("a", 1))


def test_merge_upserts_and_deletes_survive_compaction(spark, pairs, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], max_changes=2)
    table.merge(pairs(("a", 1), ("b", 1), ("c", 1)), 0)
    table.merge(
        pairs(("a", 2), ("b", 2)).withColumn(table.DELETED, col("key") == "b"), 1
    )
    table.merge(pairs(("d", 3)), 2)
    assert len(Table(spark, tmp_path).current_folders()) == 1
    table.merge(pairs(("d", 0)), 2)
    table.merge(pairs(("c", 4)), 3)
    assert rows(table.read()) == to_row_counts(("a", 2), ("c", 4), ("d", 3))
    assert rows(
        table.read(matching=pairs(("a", 0), ("b", 0)).select("key"))
    ) == to_row_counts(("a", 2))


def test_partitioned_table_reads_and_compacts_only_affected_partitions(
    spark, pairs, tmp_path
):
    table = KeyedTable(
        spark, tmp_path, ["key"], partition=F.ascii("key"), max_changes=2
    )
    table.merge(pairs(("a", 1), ("b", 1)))
    unchanged_files = table.read(matching=pairs(("b", 0)).select("key")).inputFiles()
    for value in (2, 3):
        table.merge(pairs(("a", value)))
    assert rows(table.read()) == to_row_counts(("a", 3), ("b", 1))
    assert len(unchanged_files) == 1 and len(table.read().inputFiles()) == 2
    assert unchanged_files[0] in table.read().inputFiles()


def test_conflicting_commit_is_rejected(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    journal.add(1, {"writer": "first"})
    with pytest.raises(StorageError):
        journal.add(1, {"writer": "second"})
    assert (journal.last_number(), journal.read(1)) == (1, {"writer": "first"})


def test_csv_export_quotes_fields_only_when_needed(spark, pairs, tmp_path):
    folder = CsvExport(spark, tmp_path).replace(pairs((" a", 1), ('b,"c', 2), ("", 3)))
    (part_file,) = Path(folder).glob("*.csv")
    assert part_file.read_text() == 'key,value\n a,1\n"b,""c",2\n,3\n'


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: "already set")
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)}, sparkContext=context
    )
    assert Path(new_scratch_path(session)).parent == tmp_path


def test_cluster_outputs_default_to_warehouse_dir():
    context = SimpleNamespace(master="yarn")
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "/lake"}, sparkContext=context
    )
    assert Outputs(session).location.startswith("/lake/milepost/")


def test_cluster_without_checkpoint_dir_is_rejected():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
