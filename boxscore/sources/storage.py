"""Shared working folder and atomic publication of result tables.

Jobs that write tables or checkpoints need a folder every executor can
reach.  :func:`work_dir` takes it from the session's ``spark.checkpoint.dir``
(or the SparkContext's checkpoint directory).  Only a local-mode session with
neither setting gets a fresh folder of its own, which is then registered as
the checkpoint directory.

:func:`publish` writes a table into a new version folder and then renames a
small pointer file into place, so readers see either the old or the new
table whole and a rerun simply publishes another version.  Nothing already
published is removed or overwritten.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

_POINTER = "_LATEST"  # prefix of the pointer files naming a published version
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables of this session."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="boxscore-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder below the work folder."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`new_folder` named in this run and whose rows are no longer needed."""
    fs, hpath, _ = _fs(spark, path)
    fs.delete(hpath, True)


@contextmanager
def _shuffles_removed(spark: SparkSession):
    """Tables written in this block leave no shuffle files behind."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_CLEANUP) if before is None else spark.conf.set(_CLEANUP, before)


def write_step(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet into the unused ``folder`` and read it back.

    The shuffle files behind ``df`` are removed as soon as it is written, so
    the disk holds those of one step at a time.
    """
    with _shuffles_removed(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def publish(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of table ``root/name`` and point readers at it.

    Returns the version folder.  The pointer file is written under a staging
    name and renamed to a new, timestamped pointer name, an atomic step on
    HDFS-like file systems.
    """
    spark = df.sparkSession
    version = f"{root.rstrip('/')}/{name}/v-{uuid.uuid4().hex[:16]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    fs, _, jvm = _fs(spark, version)
    Path = jvm.org.apache.hadoop.fs.Path
    table = Path(f"{root.rstrip('/')}/{name}")
    staged = Path(table, f"_staged-{uuid.uuid4().hex[:8]}")
    out = fs.create(staged, False)
    out.write(bytearray(version.encode("utf-8")))
    out.close()
    fs.rename(staged, Path(table, f"{_POINTER}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"))
    return version


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest published version of ``root/name``, or None if there is none.

    Pointer names start with a nanosecond timestamp, so the newest sorts last.
    """
    fs, _, jvm = _fs(spark, root)
    table = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}")
    if not fs.exists(table):
        return None
    pointers = sorted(
        st.getPath().getName() for st in fs.listStatus(table) if st.getPath().getName().startswith(_POINTER)
    )
    if not pointers:
        return None
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(table, pointers[-1]))
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the published version of table ``root/name``."""
    version = latest_version(spark, root, name)
    if version is None:
        raise FileNotFoundError(f"no published version of {name} under {root}")
    return spark.read.parquet(version)


def append_batch(rows: DataFrame, table_path: str, batch_id: int) -> None:
    """Append what one micro-batch computed; nothing already written is touched.

    ``rows`` must hold the full new set of rows for each of its keys, a key's
    rows in one partition.  :func:`read_latest` then shows the newest set of
    every key.  A batch that is replayed after a stop appends its rows again,
    and the later attempt wins, whether or not the first one was complete.
    """
    stamp = {"_batch": F.lit(batch_id).cast("bigint"), "_attempt": F.lit(time.time_ns()).cast("bigint")}
    rows.withColumns(stamp).write.mode("append").parquet(table_path)


def _newest_sets(spark: SparkSession, table_path: str, key: list[str], before_batch: int | None = None) -> DataFrame:
    newest = W.partitionBy(*key).orderBy(F.desc("_batch"), F.desc("_attempt"))
    rows = spark.read.parquet(table_path)
    if before_batch is not None:
        rows = rows.filter(F.col("_batch") < before_batch)
    return rows.withColumn("_rank", F.rank().over(newest)).filter("_rank = 1").drop("_rank")


def read_latest(spark: SparkSession, table_path: str, key: list[str], before_batch: int | None = None) -> DataFrame:
    """The newest rows of every key in a table that :func:`append_batch` fills, or as they were before a batch."""
    return _newest_sets(spark, table_path, key, before_batch).drop("_batch", "_attempt")


def compact_batches(spark: SparkSession, table_path: str, key: list[str], root: str, name: str) -> str:
    """Publish the table without superseded rows; its new folder can take the place of ``table_path``."""
    return publish(_newest_sets(spark, table_path, key), root, name)
