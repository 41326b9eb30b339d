"""Streaming readers for source tables, and exactly-once micro-batch sinks.

Every streaming job processes the available data in several micro-batches and then stops. Its
checkpoint is stored next to its tables, so rerunning with the same output resumes where it left
off. Late records are never dropped, so there are no watermarks and state is never evicted. For
that reason the state store defaults to RocksDB unless the session configures another one.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, floor, unix_date

from milepost.errors import InvalidRequestError
from milepost.session import STATE_STORE_SETTINGS, set_defaults
from milepost.sizing import sized_tasks
from milepost.sources.files import FileSystem
from milepost.sources.outputs import Location, Outputs
from milepost.sources.records import FolderReader, Source, open_source
from milepost.sources.schemas import SCHEMAS
from milepost.sources.scratch import scratch_scope, materialize_to_parquet
from milepost.sources.tables import KeyedTable, Table

DEFAULT_BATCHES = 3
DEFAULT_BATCH_MB = 4096

# Keep inbox files well below the size of a micro-batch.
_MAX_ROWS_PER_FILE = 2_000_000
_DAYS_PER_PERIOD = 91
# Each state partition keeps a store open with its own buffers, so size it for several tasks' rows.
_TASKS_PER_STATE_PARTITION = 2

# By default Spark ignores new files that are over a week older than the latest file.
_UNLIMITED_FILE_AGE = "36500d"


class Feed:
    """Source and sinks for one streaming job. Output goes to a folder named after the job.

    Args:
        batches: Approximate minimum number of micro-batches for a full-table backlog.
        batch_mb: Maximum input size of a micro-batch in megabytes, unless a single file is larger.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: Location,
        job_name: str,
        batches: int,
        batch_mb: int,
    ):
        if min(batches, batch_mb) < 1:
            raise InvalidRequestError(
                "a stream is read in at least one batch of at least one megabyte"
            )
        set_defaults(spark, STATE_STORE_SETTINGS)
        self.spark = spark
        self.records = open_source(spark, source)
        self.outputs = Outputs(spark, Outputs(spark, output).path(job_name))
        self._batches = batches
        self._batch_bytes = batch_mb * 2**20
        self._batch_rows = 0

    def pin(self, **state_metadata: str) -> None:
        """Record the metadata the job's state depends on, and refuse to resume if it differs."""
        report = self.outputs.report("premises")
        checkpoint = self.outputs.path("checkpoint")
        if not FileSystem(self.spark, checkpoint).exists(checkpoint):
            report.write(**state_metadata)
        elif not report.last_number() or report.latest() != state_metadata:
            raise InvalidRequestError(
                f"{self.outputs.location} was not begun with {state_metadata}; use a new output"
            )

    def read(self, table: str) -> DataFrame:
        """Return the table's raw rows as a stream with the declared schema.

        A table stored as a folder is streamed in place. A single file or a database table cannot be
        streamed directly, so rows added since the last run are first staged as files in an inbox.
        """
        raw_df = self.records.raw(table)
        input_path = self._own_folder(table) or self._deliver(raw_df)
        total_bytes = FileSystem(self.spark, input_path).size(input_path)
        batch_bytes = min(total_bytes // self._batches + 1, self._batch_bytes)
        row_count = self.spark.read.schema(SCHEMAS[table]).parquet(input_path).count()
        self._batch_rows = row_count * batch_bytes // max(total_bytes, batch_bytes)
        reader = self.spark.readStream.schema(SCHEMAS[table])
        return reader.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge=_UNLIMITED_FILE_AGE
        ).parquet(input_path)

    def _own_folder(self, table: str) -> str | None:
        if isinstance(self.records, FolderReader):
            path = self.records.path(table)
            if FileSystem(self.spark, path).is_folder(path):
                return path
        return None

    def _deliver(self, df: DataFrame) -> str:
        """Append rows not yet in the inbox, and return a glob of all its committed folders."""
        inbox = self.outputs.table("inbox")
        if inbox.exists():
            df = materialize_to_parquet(df.exceptAll(inbox.read()))
        rows_per_batch = math.ceil(df.count() / self._batches)
        inbox.append(df, rows_per_file=min(rows_per_batch, _MAX_ROWS_PER_FILE))
        return f"{inbox.path}/{{{','.join(inbox.head().folders)}}}"

    def each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        final_table: Table | KeyedTable,
    ) -> None:
        """Call ``process_batch`` on each micro-batch not yet committed to ``final_table``.

        ``final_table`` must be the table that ``process_batch`` writes last. Scratch data is
        released after each batch. Tasks and state partitions are sized for a full batch, but Spark
        keeps the number of state partitions from the first run.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if final_table.has_batch(batch_id):
                _write_to_noop_sink(batch_df)
            else:
                with scratch_scope(self.spark), sized_tasks(
                    self.spark, self._batch_rows
                ):
                    process_batch(batch_df, batch_id)

        with sized_tasks(self.spark, self._batch_rows // _TASKS_PER_STATE_PARTITION):
            query = (
                stream_df.writeStream.outputMode("update")
                .foreachBatch(write_batch)
                .option("checkpointLocation", self.outputs.path("checkpoint"))
                .trigger(availableNow=True)
                .start()
            )
        query.awaitTermination()

    def land(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a batch so it is computed once and later steps can use adaptive execution."""
        return materialize_to_parquet(batch_df, self.spark)

    def upsert(
        self, updates_df: DataFrame, table_name: str, *key_cols: str
    ) -> DataFrame:
        """Upsert a streaming aggregate's updated rows into a keyed table, and return the table."""
        table = self.outputs.keyed_table(table_name, *key_cols)
        table.create_if_missing(updates_df.schema)
        self.each_batch(updates_df, table.merge, table)
        return table.read()

    def append(self, stream_df: DataFrame, table_name: str) -> DataFrame:
        """Append each row to a table exactly once, and return the table."""
        table = self.outputs.table(table_name)
        table.create_if_missing(stream_df.schema)
        self.each_batch(stream_df, table.append, table)
        return table.read()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Unlike a streaming ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so
    a heavily duplicated row does not cause skew. Every batch has its own timestamp, so a row is new
    if and only if all of its occurrences have the same timestamp.
    """
    return (
        stream_df.withColumn("seen", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))
        .filter(col("first_seen") == col("last_seen"))
        .select(stream_df.columns)
    )


def quarter_partition(date_col: Column | str) -> Column:
    """Return a quarterly (91-day) partition value, for tables that batches look up by date."""
    return floor(unix_date(date_col) / _DAYS_PER_PERIOD)


def _write_to_noop_sink(batch_df: DataFrame) -> None:
    # Spark commits a batch's state only when the batch is fully consumed.
    batch_df.write.format("noop").mode("append").save()
