"""Reproducible shuffling into shards by a Feistel permutation of row numbers.

Rows are numbered in ``doc_id`` order.  A Feistel network permutes the
numbers below the next even power of two; a number that leaves the table's
range is permuted again until it falls inside (cycle walking).  The result is
a permutation of all rows that needs no shuffle of its own: shard and slot of
any row follow from its number, and :func:`permuted` also runs backwards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxscore.llm.tables import id_and_text, read_documents, written

_ROUNDS = 6


def _mixed(half: np.ndarray, key: int) -> np.ndarray:
    x = half + np.uint64(key)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def permuted(numbers: np.ndarray, rows: int, seed: int = 0, backwards: bool = False) -> np.ndarray:
    """The place of each row number below ``rows``; with ``backwards``, the number at each place."""
    half = np.uint64(max(1, (max(rows - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = [(seed * 0x9E3779B97F4A7C15 + (i + 1) * 0xD1B54A32D192ED03) % 2**64 for i in range(_ROUNDS)]
    out = np.asarray(numbers).astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for key in reversed(keys) if backwards else keys:
            if backwards:
                left, right = right ^ (_mixed(left, key) & mask), left
            else:
                left, right = right, left ^ (_mixed(right, key) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= rows]
    return out.astype(np.int64)


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal all rows into ``shards`` shards whose row counts differ by one at most.

    Returns ``doc_id, size, text_crc32, shard, slot``; ``size`` is the text's
    UTF-8 length plus 16 bytes, and a null text counts as empty.  Rows that
    repeat a ``doc_id`` are separate rows; those without one come first in the
    numbering.
    """
    text = F.coalesce("text", F.lit(""))
    rows = id_and_text(docs).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    order = ["doc_id", "text_crc32", "size"]
    placed = written(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()),
        "row-numbers",
    ).withColumn("part", F.shiftright("place", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    counts = placed.groupBy("part").agg(F.count("*").alias("rows"))
    starts = written(counts.withColumn("start", F.coalesce(F.sum("rows").over(before), F.lit(0))), "row-starts")
    total = starts.agg(F.sum("rows")).first()[0] or 0

    @F.pandas_udf("long")
    def dealt(number: pd.Series) -> pd.Series:
        return pd.Series(permuted(number.to_numpy(), total, seed))

    number = F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        placed.join(starts.select("part", "start"), "part")
        .withColumn("dealt", dealt(number))
        .select("doc_id", "size", "text_crc32", (F.col("dealt") % shards).cast("int").alias("shard"), F.floor(F.col("dealt") / shards).alias("slot"))
    )


def forty_shards(spark, folder: str) -> DataFrame:
    """All documents dealt into 40 shards with equal row counts."""
    dealt = shuffled_shards(read_documents(spark, folder), 40)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
