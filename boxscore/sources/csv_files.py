"""The three source CSV files: found by header, typed, and kept as catalog tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxscore.sources.schemas import SCHEMAS

# Headers of the season file that differ from the column names of season_lines.
# The file's first column, which numbers the lines, has no header; Spark calls it _c0.
SEASON_HEADERS = {
    "row_id": "_c0", "season": "Year", "player": "Player", "pos": "Pos", "age": "Age", "team": "Tm", "games": "G",
    "minutes": "MP", "pts": "PTS", "trb": "TRB", "ast": "AST", "stl": "STL", "blk": "BLK", "fg_pct": "FG%",
    "fg3_pct": "3P%", "ft_pct": "FT%", "ts_pct": "TS%", "per": "PER", "ws": "WS", "ws_per_48": "WS/48",
    "obpm": "OBPM", "dbpm": "DBPM", "bpm": "BPM", "vorp": "VORP",
}
# Headers of the birthplace file that differ from the column names of player_places.
PLACE_HEADERS = {"player_id": "_c0", "player": "Player", "height_cm": "height", "weight_kg": "weight", "college": "collage"}
HEADERS = {"season_lines": SEASON_HEADERS, "player_places": PLACE_HEADERS}


def _typed(text: Column, kind: T.DataType) -> Column:
    """A field as ``kind``; empty fields, NaN and what is no number become NULL."""
    filled = F.when(~text.isin("", "NaN"), text)
    if isinstance(kind, T.IntegralType):
        return filled.try_cast("double").try_cast(kind)  # whole numbers are often written like 1990.0
    return filled.try_cast(kind)


def _raw(spark: SparkSession, path: str) -> DataFrame:
    """All fields as text; quotes inside quoted fields are doubled."""
    return spark.read.option("header", True).option("escape", '"').csv(path)


def _under_own_names(raw: DataFrame, table: str) -> DataFrame:
    headers, kinds = HEADERS.get(table, {}), {f.name: f.dataType for f in raw.schema}

    def column(field: T.StructField) -> Column:
        header = next((h for h in (field.name, headers.get(field.name)) if h in kinds), None)
        if header is None:
            return F.lit(None).cast(field.dataType).alias(field.name)
        value = F.col(f"`{header}`")
        typed = _typed(value, field.dataType) if isinstance(kinds[header], T.StringType) else value.try_cast(field.dataType)
        return typed.alias(field.name)

    return raw.select(*[column(f) for f in SCHEMAS[table]])


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read CSV files with the columns of ``table``, found by name or by source header in any order.

    Columns that the files lack are NULL, other columns are left out.  Text
    is kept as it is, outer spaces included.
    """
    return _under_own_names(_raw(spark, path), table)


def read_catalog_table(spark: SparkSession, catalog_name: str, table: str) -> DataFrame:
    """Like :func:`read_csv` for a catalog table, whose columns may carry the source headers."""
    return _under_own_names(spark.table(catalog_name), table)


def load_source_files(spark: SparkSession, files: dict[str, tuple[str, dict[str, T.DataType]]], schema: str) -> DataFrame:
    """Load CSV files into tables of the catalog schema ``schema`` and describe what each column holds.

    ``files`` gives each table's path and the types of its headers.  Returns
    the rows of :func:`column_contents` for all tables, read back by name.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for table, (path, headers) in files.items():
        typed = _raw(spark, path).select(*[_typed(F.col(f"`{h}`"), kind).alias(h) for h, kind in headers.items()])
        typed.write.mode("errorifexists").format("parquet").saveAsTable(f"{schema}.{table}")
    return reduce(DataFrame.unionByName, [column_contents(spark.table(f"{schema}.{t}"), t) for t in files])


def column_contents(table: DataFrame, name: str) -> DataFrame:
    """One row per column: rows, filled values, and the range of its text or numbers.

    Columns: table_name, column_name, rows, filled, min_text, max_text,
    total_length (code points), min_number, max_number.  One aggregation
    covers all columns.
    """

    def contents(field: T.StructField) -> Column:
        c = F.col(f"`{field.name}`")
        text = c if isinstance(field.dataType, T.StringType) else F.lit(None).cast("string")
        number = F.lit(None).cast("double") if isinstance(field.dataType, T.StringType) else c.cast("double")
        return F.struct(
            F.lit(name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("rows"),
            F.count(c).alias("filled"),
            F.min(text).alias("min_text"),
            F.max(text).alias("max_text"),
            F.sum(F.char_length(text)).cast("bigint").alias("total_length"),
            F.min(number).alias("min_number"),
            F.max(number).alias("max_number"),
        )

    return table.agg(F.array(*[contents(f) for f in table.schema]).alias("columns")).select(F.inline("columns"))
