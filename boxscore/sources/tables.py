"""Readers and the shared cleaned views of the source tables.

Every analysis starts from one of three views defined here:

* :func:`current_lines` -- the season lines as they stand now: one row per
  ``row_id`` (its latest ``ingested_at`` version), NaN turned into NULL and
  lines without a player left out.
* :func:`resolved_lines` -- one line per player and season: the season total
  line (team ``TOT``) of a traded player, else the single team line.
* :func:`first_bios` -- one biography per name, chosen in a fixed order so that
  namesakes resolve the same way on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from boxscore.sources.schemas import SCHEMAS, SEASON_DOUBLES

TOTAL_TEAM = "TOT"  # team code of a traded player's season total line

# Order that picks a name's "first" biography; NULLs sort last in each field.
BIO_ORDER = ["year_start", "year_end", "position", "height", "weight", "college"]


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the six source tables under its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the given double columns (all stat columns by default)."""
    cols = [c for c in (columns or SEASON_DOUBLES) if c in df.columns]
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in cols})


def latest_per_row_id(lines: DataFrame) -> DataFrame:
    """Keep the version of each ``row_id`` with the greatest ``ingested_at``.

    Written as ``row_number() == 1`` over a ``row_id`` window, which Spark
    plans with a partial ``WindowGroupLimit`` before the shuffle: every map
    task already keeps one version per ``row_id``, so a row_id delivered very
    many times is reduced before it is shuffled.  Unlike an aggregate over a
    struct of all columns, the window passes columns through untouched, so
    Catalyst prunes the Parquet scan to the columns a query uses.  Versions
    that share ``row_id`` and ``ingested_at`` are identical copies, so which
    one is kept does not matter.
    """
    latest = W.partitionBy("row_id").orderBy(F.desc("ingested_at"))
    return lines.withColumn("_v", F.row_number().over(latest)).filter(F.col("_v") == 1).drop("_v")


def current_lines(lines: DataFrame) -> DataFrame:
    """Season lines as they stand: latest version per ``row_id``, NaN as NULL,
    lines without a player dropped."""
    return nan_to_null(latest_per_row_id(lines)).filter(F.col("player").isNotNull())


def is_total(team: Column | str = "team") -> Column:
    col = F.col(team) if isinstance(team, str) else team
    return col == F.lit(TOTAL_TEAM)


def resolved_lines(current: DataFrame) -> DataFrame:
    """One line per player and season: ``TOT`` lines, plus the lines of player
    seasons that have no ``TOT`` line.

    Written as an anti join against the distinct (player, season) keys of the
    total lines instead of a window over (player, season), so a very large
    group never has to sit in one task's window buffer; adaptive execution can
    split a skewed key of the anti join.
    """
    totals = current.filter(is_total())
    total_keys = totals.select(
        F.col("player").alias("_tp"), F.col("season").alias("_ts")
    ).distinct()
    others = current.filter(~is_total() | F.col("team").isNull())
    singles = others.join(
        total_keys,
        (others["player"].eqNullSafe(total_keys["_tp"]))
        & (others["season"].eqNullSafe(total_keys["_ts"])),
        "left_anti",
    )
    return totals.unionByName(singles)


def _nulls_last_key(columns: list[str]) -> list[Column]:
    key: list[Column] = []
    for c in columns:
        key.append(F.col(c).isNull().alias(f"_n_{c}"))
        key.append(F.col(c).alias(f"_k_{c}"))
    return key


def first_bios(bios: DataFrame) -> DataFrame:
    """One biography per name: the first by year_start, year_end, position,
    height, weight, college (NULLs last), remaining columns as tie-breaks.

    ``min`` over a struct whose fields interleave "is NULL" flags with the
    values gives the NULLs-last order in one partial aggregation per name.
    """
    payload = [c for c in bios.columns if c != "name"]
    order = [c for c in BIO_ORDER if c in payload] + [c for c in payload if c not in BIO_ORDER]
    packed = F.struct(*_nulls_last_key(order), F.struct(*payload).alias("_bio"))
    return (
        bios.groupBy("name")
        .agg(F.min(packed).alias("_first"))
        .select("name", *[F.col(f"_first._bio.{c}").alias(c) for c in payload])
    )


def requested_names(bios: DataFrame, current: DataFrame) -> DataFrame:
    """Every distinct name that has a biography or a current season line."""
    return (
        bios.select("name")
        .unionByName(current.select(F.col("player").alias("name")))
        .filter(F.col("name").isNotNull())
        .distinct()
    )
