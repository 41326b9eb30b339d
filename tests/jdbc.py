"""JDBC fakes that evaluate SQL in-process, without connecting to an external database."""

from functools import reduce
from types import SimpleNamespace

import duckdb
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter

from milepost.sources import database
from milepost.sources.schemas import SCHEMAS

# Placeholder URL.
URL = "jdbc:example"


class FakeJdbcSource:
    """Serves JDBC reads from Parquet tables via Spark SQL, recording each read's partition count."""

    def __init__(self, spark, monkeypatch):
        self.parts_read, self._spark = {}, spark
        monkeypatch.setattr(
            DataFrameReader,
            "jdbc",
            lambda _, *args, **kwargs: self._read(*args, **kwargs),
        )

    def serve(self, folder):
        for view, table in [*zip(SCHEMAS, SCHEMAS), ("registrar_log", "class_log")]:
            df = self._spark.read.schema(SCHEMAS[table]).parquet(
                f"{folder}/{table}.parquet"
            )
            df.createOrReplaceTempView(view)
        self.parts_read.clear()
        return self

    @property
    def sorts(self):
        return sum("NTILE" in query for query in self.parts_read)

    def _read(self, url, table, predicates, properties):
        self.parts_read[table] = len(predicates or [None])
        queries = (
            f"SELECT * FROM {table} WHERE {predicate}"
            for predicate in predicates or [True]
        )
        return reduce(DataFrame.union, map(self._spark.sql, queries))


class FakeJdbcDatabase:
    """Runs JDBC writes, reads and transactions against in-memory DuckDB tables.

    Attributes:
        attempts: Fraction of rows written by each simulated task attempt.
        failing: Statements starting with this prefix raise an error.
        before_commit: Callback invoked before each commit, while the transaction is still open.
    """

    def __init__(self, spark, monkeypatch):
        self.attempts = [1]
        self.failing = None
        self.before_commit = lambda: None
        self._spark, self._store = spark, duckdb.connect()
        monkeypatch.setattr(
            DataFrameWriter,
            "jdbc",
            lambda writer, *args: self._write(writer._df, *args),
        )
        monkeypatch.setattr(
            DataFrameReader, "jdbc", lambda _, url, table, **kwargs: self._read(table)
        )
        monkeypatch.setattr(database, "_connect", self._connect)

    def sql(self, statement):
        return self._store.execute(statement).fetchall()

    def tables(self):
        return [name for (name,) in self.sql("SHOW TABLES")]

    def _read(self, table):
        return self._spark.createDataFrame(
            self._store.sql(f"FROM {table}").to_arrow_table()
        )

    def _write(self, df, url, table, mode, options):
        if mode == "errorifexists":
            self._store.from_arrow(df.toArrow()).create(table)
            return
        for fraction in self.attempts:
            arrow_table = df.toArrow()
            self._store.from_arrow(
                arrow_table[: int(fraction * len(arrow_table))]
            ).insert_into(table)

    def _connect(self, *_):
        cursor = self._store.cursor()

        def execute(statement):
            if self.failing and statement.startswith(self.failing):
                raise OSError("made-up failure")
            cursor.execute(statement)

        def commit():
            self.before_commit()
            cursor.commit()

        return SimpleNamespace(
            setAutoCommit=lambda auto_commit: auto_commit or cursor.begin(),
            createStatement=lambda: SimpleNamespace(executeUpdate=execute),
            commit=commit,
            rollback=cursor.rollback,
            close=cursor.close,
        )
