"""Shared folder for checkpoints and the tables a job writes.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can
reach; jobs cut lineage there and create their output stores under it.
When the setting is absent, a local session gets a private folder, and a
cluster session is refused: a machine-local folder would not survive the
loss of the machine.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession


# Folders of the tables that ``keep`` wrote in this run.
_kept: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; set it when unset."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        conf = tempfile.mkdtemp(prefix="scanlake-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", conf)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(conf)
    return conf.rstrip("/")


def new_store(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one job's output tables, under the shared root."""
    return f"{shared_root(spark)}/scanlake-{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    The copy survives the loss of executors, unlike a local checkpoint.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting that holds for the enclosed writes only."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_parts(df: DataFrame, path: str, by: list[str], dealt: bool = False) -> None:
    """Append ``df`` to the Parquet table ``path`` with a folder for each value
    of ``by``, of which there may be many.

    Spark sorts what a task writes by its folder. Rows with long texts outgrow
    the memory of a task that reads a large file, so they are dealt out by
    folder first, into partitions of the session's advisory size; a folder with
    very many rows is split. ``dealt`` says that ``df`` reads such a table: its
    files are small enough if a task takes few of them."""
    with setting(df.sparkSession, "spark.sql.files.maxPartitionBytes", "16m") if dealt else nullcontext():
        rows = df if dealt else df.hint("rebalance", by[0])
        rows.write.mode("append").option("compression", "zstd").partitionBy(*by).parquet(path)


def read_as(df: DataFrame, path: str) -> DataFrame:
    """The Parquet table ``path`` with the schema of ``df``, so that empty
    tables and partition columns keep their types."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def persist(df: DataFrame, path: str, split_by: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and read it back.

    With ``split_by``, a column of few values, each value gets a folder. Tasks
    keep a file open for each value, so that nothing is sorted or shuffled."""
    writer = df.write.mode("errorifexists")
    if not split_by:
        writer.parquet(path)
        return read_as(df, path)
    with setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "8"):
        writer.option("compression", "zstd").partitionBy(split_by).parquet(path)
    return read_as(df, path)


def keep(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` as an intermediate table and read it back, cutting its
    lineage. :func:`discard` deletes the table when nothing reads it any more.

    What Spark shuffled for the write is deleted at once. Otherwise it fills the
    disks until the driver's memory is cleaned up, long after many such steps."""
    path = new_store(df.sparkSession, name)
    with setting(df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        table = persist(df, path)
    _kept[table] = path
    return table


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote itself."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def discard(*tables: DataFrame | None) -> None:
    """Delete intermediate tables returned by :func:`keep`; others are left alone."""
    for table in tables:
        path = None if table is None else _kept.pop(table, None)
        if path:
            delete_folder(table.sparkSession, path)
