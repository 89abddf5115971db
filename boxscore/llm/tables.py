"""Reading the documents table and keeping intermediate tables in the shared folder."""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.sources.storage import delete_folder, new_folder

_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` (long) and ``text``, so that other columns can neither clash nor be read."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet into a new shared folder and read it back.

    This fixes the rows, cuts the lineage and survives lost executors.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession):
    """A function like :func:`written` whose tables are deleted when the block ends.

    Nothing that is read after the block may depend on them.
    """
    folders = []

    def write(df: DataFrame, label: str) -> DataFrame:
        folders.append(new_folder(spark, label))
        df.write.parquet(folders[-1])
        return spark.read.schema(df.schema).parquet(folders[-1])

    try:
        yield write
    finally:
        for folder in folders:
            delete_folder(spark, folder)


def limit_batches(spark: SparkSession, size: str = "4m") -> None:
    """Send texts to Python workers in smaller Arrow batches, unless the session has a limit of its own.

    With Spark's usual limit of 64 MB, each task holds several copies of that
    much text at once, in the JVM and in Python.
    """
    if spark.conf.get(_BATCH, None) in (None, "64MB", "67108864", "67108864b"):
        spark.conf.set(_BATCH, size)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
