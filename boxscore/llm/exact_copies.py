"""Exact de-duplication by a merge tree over sorted runs of text digests.

Each input partition makes one run: its distinct digests, each with the
identifier to retain and the number of rows.  In every round, neighbouring
runs meet and are merged, ``fan_in`` at a time, which leaves one row per
digest and round.  A run is spread over many tasks by digest prefix, so no
task holds a whole run, and a text repeated in a third of all rows costs one
row per run.  Equality is verified at every level: a second, independent hash
and the length are part of what must agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from boxscore.llm.tables import id_and_text, read_documents, written

_SAME = ["text_sha256", "second_hash", "bytes"]


def merge_runs(runs: DataFrame, width: int, fan_in: int, best_first: Column) -> DataFrame:
    """Merge ``width`` runs (``run``, digest columns, ``keep_id``, ``group_size``) into one.

    Equal digests of the runs that meet lie next to each other in sorted
    order, at most ``fan_in`` of them.  The first one, by ``best_first``,
    stays and takes the rows of the others.
    """
    order = ["run", "prefix", *_SAME]
    equal = W.partitionBy(*order).orderBy(best_first)
    whole = equal.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    while width > 1:
        met = runs.withColumn("run", F.floor(F.col("run") / fan_in)).withColumn("prefix", F.substring("text_sha256", 1, 3))
        runs = (
            met.repartition("run", "prefix")
            .sortWithinPartitions(*order, best_first)
            .withColumns({"place": F.row_number().over(equal), "group_size": F.sum("group_size").over(whole)})
            .where("place = 1")
            .drop("prefix", "place")
        )
        width = -(-width // fan_in)
    return runs.drop("run")


def exact_copies(docs: DataFrame, keep: str = "smallest", fan_in: int = 8) -> DataFrame:
    """For each row, the identifier retained for its text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  ``keep`` is
    ``smallest`` or ``largest`` identifier.  A null text equals an empty one.
    Rows without ``doc_id`` are retained only where no row of their group has
    one; rows that repeat text and ``doc_id`` are all marked as kept.
    """
    pick, best_first = {"smallest": (F.min, F.asc_nulls_last("keep_id")), "largest": (F.max, F.desc_nulls_last("keep_id"))}[keep]
    text = F.coalesce("text", F.lit(""))
    digests = written(
        id_and_text(docs).select(
            "doc_id",
            F.sha2(text, 256).alias("text_sha256"),
            F.xxhash64(text).alias("second_hash"),
            F.octet_length(text).alias("bytes"),
            F.spark_partition_id().alias("run"),
        ),
        "digests",
    )
    width = (digests.agg(F.max("run")).first()[0] or 0) + 1
    runs = digests.groupBy("run", *_SAME).agg(pick("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = merge_runs(runs, width, fan_in, best_first).where("group_size > 1")
    return digests.join(groups, _SAME, "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.when(F.col("group_size").isNull(), True).otherwise(F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def newest_copies(spark, folder: str) -> DataFrame:
    """Every document with the largest ``doc_id`` that has the same text."""
    return exact_copies(read_documents(spark, folder), keep="largest")
