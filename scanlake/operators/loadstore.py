"""Stored load tables: raw and archived findings per load, masters, ledger.

Files are only ever added. Rows of a load are written under
``<table>/load_id=<id>/attempt=<run>`` and become visible through a commit
row (table, load_id, attempt); the newest commit of a load decides which
attempt is current, and a commit without an attempt purges the load. So a
reload or purge replaces a load's rows atomically for readers, a job that
stops half-way leaves the last committed state, and a rerun of the same
attempt rewrites nothing that readers see twice.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanlake.operators import ledger as lg
from scanlake.operators.joins import dimension_join
from scanlake.operators.storage import delete_folder, write_parts

LEDGER_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("run_date", T.TimestampNTZType()), T.StructField("scan_date", T.TimestampNTZType()),
    T.StructField("status", T.StringType()), T.StructField("load_status", T.StringType()),
    T.StructField("time_taken", T.LongType()), T.StructField("prev_run_date", T.TimestampNTZType()),
    T.StructField("prev_time_taken", T.LongType()), T.StructField("prev_status", T.StringType()),
])

EVENT_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()), T.StructField("seq", T.LongType()),
    T.StructField("file_name", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("load_status", T.StringType()), T.StructField("run_date", T.TimestampNTZType()),
    T.StructField("scan_date", T.TimestampNTZType()), T.StructField("time_taken", T.LongType()),
])

COMMIT_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()), T.StructField("load_id", T.LongType()),
    T.StructField("attempt", T.StringType()), T.StructField("committed", T.LongType()),
])


def with_field(schema: T.StructType, name: str, dtype: T.DataType) -> T.StructType:
    """A copy of ``schema`` with one more field (the original is untouched)."""
    return T.StructType(list(schema.fields) + [T.StructField(name, dtype)])


def new_attempt() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


class LoadStore:
    """The tables of one store folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()  # attempts of this run

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self.path(name))
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], schema)
            raise

    # ledger ---------------------------------------------------------------
    def seed_ledger(self, ledger: DataFrame) -> None:
        """Store the ledger rows a new store starts from; one in use keeps its own."""
        if not self._read("ledger_base", LEDGER_SCHEMA).isEmpty():
            return
        ledger.select(*lg.LEDGER_COLUMNS).write.mode("append").parquet(self.path("ledger_base"))

    def add_events(self, events: DataFrame) -> None:
        events.select(*EVENT_SCHEMA.names).write.mode("append").parquet(self.path("ledger_events"))

    def next_seq(self) -> int:
        """A sequence base above every stored event (one scalar aggregate)."""
        top = self._read("ledger_events", EVENT_SCHEMA).agg(F.max("seq")).first()[0]
        return (int(top or 0) // 1_000_000_000 + 1) * 1_000_000_000

    def max_load_id(self) -> int:
        """Largest load id in the ledger, from stored rows and events alone."""
        ids = (self._read("ledger_base", LEDGER_SCHEMA).select("load_id")
               .unionByName(self._read("ledger_events", EVENT_SCHEMA).select("load_id")))
        return int(ids.agg(F.max("load_id")).first()[0] or 0)

    def ledger(self) -> DataFrame:
        """Current ledger: stored rows folded with every status event."""
        return lg.fold(self._read("ledger_base", LEDGER_SCHEMA), self._read("ledger_events", EVENT_SCHEMA))

    # load tables ------------------------------------------------------------
    def _commit(self, table: str, load_ids: DataFrame, attempt: str | None) -> None:
        stamp = time.time_ns()
        (load_ids.select(F.lit(table).alias("table"), F.col("load_id").cast("bigint"),
                         F.lit(attempt).cast("string").alias("attempt"),
                         F.lit(stamp).cast("bigint").alias("committed"))
         .write.mode("append").parquet(self.path("commits")))

    def write_loads(self, table: str, rows: DataFrame, load_ids: DataFrame, attempt: str, dealt: bool = False) -> None:
        """Write rows of the given loads as one attempt and make it current.

        ``rows`` carries load_id; loads in ``load_ids`` without rows become
        empty. Rows are written before the commit, so readers never see a
        half-written load."""
        self._written.add(attempt)
        write_parts(rows.withColumn("attempt", F.lit(attempt)), self.path(table), ["load_id", "attempt"], dealt)
        self._commit(table, load_ids, attempt)

    def copy_loads(self, source: str, table: str, schema: T.StructType, load_ids: DataFrame, attempt: str) -> None:
        """Write the rows of an attempt that ``source`` holds to ``table`` too."""
        self.write_loads(table, self.attempt_rows(source, schema, attempt), load_ids, attempt, dealt=True)

    def purge(self, table: str, load_ids: DataFrame) -> None:
        """Hide every row of the given loads."""
        self._commit(table, load_ids, None)

    def obsolete(self, table: str) -> DataFrame:
        """Stored attempts (load_id, attempt) that no reader sees any more."""
        stored = self._read(table, T.StructType([T.StructField("load_id", T.LongType()), T.StructField("attempt", T.StringType())]))
        return stored.distinct().join(self.current_attempts(table), ["load_id", "attempt"], "left_anti")

    def delete_obsolete(self, table: str) -> None:
        """Delete the files of obsolete attempts that this run wrote. Those of
        earlier runs stay until the store's owner removes the folders that
        :meth:`obsolete` names."""
        for r in self.obsolete(table).where(F.col("attempt").isin(list(self._written))).toLocalIterator():
            delete_folder(self.spark, self.path(table, f"load_id={r.load_id}", f"attempt={r.attempt}"))

    def current_attempts(self, table: str) -> DataFrame:
        commits = self._read("commits", COMMIT_SCHEMA).where(F.col("table") == table)
        latest = commits.groupBy("load_id").agg(F.max_by("attempt", "committed").alias("attempt"))
        return latest.where(F.col("attempt").isNotNull())

    def rows(self, table: str, schema: T.StructType) -> DataFrame:
        """Current rows of a load table (schema without load_id and attempt)."""
        full = T.StructType(list(schema.fields) + [T.StructField("load_id", T.LongType()),
                                                   T.StructField("attempt", T.StringType())])
        stored = self._read(table, full)
        return dimension_join(stored, self.current_attempts(table), ["load_id", "attempt"], "left_semi").drop("attempt")

    def attempt_rows(self, table: str, schema: T.StructType, attempt: str) -> DataFrame:
        """Rows written by one attempt (partition-pruned), with load_id."""
        full = T.StructType(list(schema.fields) + [T.StructField("load_id", T.LongType()),
                                                   T.StructField("attempt", T.StringType())])
        return self._read(table, full).where(F.col("attempt") == attempt).drop("attempt")

    # versioned whole tables ------------------------------------------------
    def write_version(self, name: str, df: DataFrame, attempt: str) -> None:
        df.write.mode("errorifexists").parquet(self.path(name, f"version={attempt}"))
        self._commit(f"version:{name}", self.spark.createDataFrame([(0,)], "load_id bigint"), attempt)

    def version(self, name: str, schema: T.StructType) -> DataFrame:
        cur = self.current_attempts(f"version:{name}").collect()
        if not cur:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name, f"version={cur[0]['attempt']}"))
