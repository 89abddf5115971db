"""Repeatable table samples for the assistant's schema memory.

Rows are picked by the smallest hash of their content (ties by the values
themselves), so the same input always yields the same sample whatever the
partitioning or cluster size.  The pick is a per-task top-n followed by one
merge of n rows per task (``TakeOrderedAndProject``), never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

SAMPLE_ROWS = 5


def table_preview(df: DataFrame, key: str, n: int = SAMPLE_ROWS) -> DataFrame:
    """``n`` repeatable rows of ``df`` in its own schema, chosen by hash of ``key``."""
    return df.orderBy(F.xxhash64(key), F.col(key)).limit(n)


def _sample(df: DataFrame, n: int) -> DataFrame:
    cols = df.columns
    order = [F.xxhash64(*cols)] + [F.col(c) for c in cols]
    top = df.orderBy(*order).limit(n)
    return top.withColumn("_pick", F.row_number().over(W.orderBy(*order)))


def schema_sample_snapshot(tables: dict[str, DataFrame], n: int = SAMPLE_ROWS) -> DataFrame:
    """Schema of every table with ``n`` repeatable sample values per column.

    Columns: table_name, ordinal, column_name, data_type, samples.  The
    samples of one table come from the same picked rows, in the same order,
    for every column; values are cast to string and NULL stays NULL.  An empty
    table has empty sample lists.
    """
    parts = []
    for name, df in tables.items():
        picked = _sample(df, n)
        cells = F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("ordinal"),
                    F.col(f"`{f.name}`").cast("string").alias("value"),
                )
                for i, f in enumerate(df.schema.fields)
            ]
        )
        long = picked.select("_pick", F.explode(cells).alias("_c")).select("_pick", "_c.*")
        grouped = long.groupBy("ordinal").agg(
            F.array_sort(F.collect_list(F.struct("_pick", "value"))).alias("_vals")
        )
        columns = df.sparkSession.createDataFrame(
            [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
            "ordinal int, column_name string, data_type string",
        )
        parts.append(
            columns.join(grouped, "ordinal", "left").select(
                F.lit(name).alias("table_name"),
                "ordinal",
                "column_name",
                "data_type",
                F.coalesce(F.transform("_vals", lambda v: v["value"]), F.array().cast("array<string>")).alias("samples"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
