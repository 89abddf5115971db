"""Report templates: name searches and per-season leaderboards.

These join the season lines to *every* matching biography row, so a line of
a name with two biographies (namesakes, or a repeated bio) appears once per
bio row -- the same repetition a SQL join on the name gives.  Leaderboards
rank lines, not players: a traded player's team lines and ``TOT`` line are
ranked alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from boxscore.functions.text import contains_literal

# Sort columns a caller may name, in source spelling or ours.  ``WS/48`` is the
# win shares divided by 48, as the unquoted source template computes it.
SORT_ALIASES = {
    "PTS": "pts", "TRB": "trb", "AST": "ast", "STL": "stl", "BLK": "blk",
    "FG%": "fg_pct", "3P%": "fg3_pct", "FT%": "ft_pct", "TS%": "ts_pct",
    "PER": "per", "WS": "ws", "WS/48": "ws_div_48", "OBPM": "obpm",
    "DBPM": "dbpm", "BPM": "bpm", "VORP": "vorp", "G": "games", "Year": "season",
}


def sort_column(stat: str, allowed: list[str]) -> str:
    """Resolve a caller's sort column to one of ``allowed``; anything else raises."""
    name = SORT_ALIASES.get(stat.strip().strip("`"), stat.strip().strip("`"))
    name = name.lower() if name.lower() in allowed else name
    if name not in allowed:
        raise ValueError(f"unknown sort column {stat!r}; expected one of {sorted(allowed)}")
    return name


def _bio_matches(bios: DataFrame, position: str) -> DataFrame:
    """Biography rows whose position contains ``position`` ('' = any non-NULL)."""
    return bios.filter(contains_literal("position", position)).select(
        F.col("name").alias("_bio_name"), F.col("position").alias("bio_position")
    )


def _candidates(current: DataFrame, bios: DataFrame, position: str) -> DataFrame:
    """Each (current line, matching bio row) pair -- a line repeats per bio row."""
    b = _bio_matches(bios, position)
    return current.join(b, current["player"] == b["_bio_name"]).drop("_bio_name")


def _tie_break(stat: str, with_position: bool) -> list[Column]:
    if with_position:
        return [F.desc_nulls_last(stat), *[F.asc_nulls_last(c) for c in ["player", "team", "row_id", "bio_position"]]]
    return [F.desc_nulls_last(stat), F.asc("player"), F.asc("team"), F.asc("row_id")]


def _ranked(df: DataFrame, order: list[Column], limit: int, per_season: bool) -> DataFrame:
    """Top ``limit`` rows by ``order``, overall or per non-NULL season.

    Per season this is ``row_number() <= limit`` over a season window, which
    Spark plans as a ``WindowGroupLimit``: each map task trims its rows to the
    top ``limit`` per season before the shuffle.  Overall it is an ordered
    ``limit``, planned as ``TakeOrderedAndProject`` (a per-task top-k heap).
    """
    if per_season:
        w = W.partitionBy("season").orderBy(*order)
        return (
            df.filter(F.col("season").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= limit)
        )
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(W.orderBy(*order)))


def position_leaders(
    current: DataFrame,
    bios: DataFrame,
    position: str,
    season: int | None,
    stat: str,
    limit: int,
) -> DataFrame:
    """Top ``limit`` season lines of a season and position by ``stat``.

    Columns: rank, player, season, pts, trb, ast, ws (``season=None`` ranks
    every season separately and puts season first).  ``position`` is a
    case-sensitive substring of the bio position; ``''`` matches every
    non-NULL position.  Ties go by player, team, row_id.
    """
    allowed = ["pts", "trb", "ast", "stl", "blk", "fg_pct", "fg3_pct", "ft_pct", "ts_pct",
               "per", "ws", "obpm", "dbpm", "bpm", "vorp", "games", "minutes"]
    stat = sort_column(stat, allowed)
    lines = current if season is None else current.filter(F.col("season") == F.lit(season))
    cand = _candidates(lines, bios, position)
    ranked = _ranked(cand, _tie_break(stat, False), limit, season is None)
    cols = ["player", "pts", "trb", "ast", "ws"]
    rank = F.col("rank").cast("int").alias("rank")
    if season is None:
        return ranked.select("season", rank, *cols)
    return ranked.select(rank, "player", "season", "pts", "trb", "ast", "ws")


def efficiency_leaders(
    current: DataFrame,
    bios: DataFrame,
    season: int | None,
    position: str,
    min_games: int,
    sort_by: str,
    limit: int,
) -> DataFrame:
    """Top ``limit`` lines of a season and position by an advanced metric.

    Columns: rank, player, position, season, pts, ts_pct, per, ws, ws_div_48,
    obpm, dbpm, bpm, vorp (``season=None`` ranks every season and puts season
    first).  Only lines with at least ``min_games`` games count.
    ``ws_div_48`` is win shares divided by 48, not the ``ws_per_48`` column.
    """
    lines = current.filter(F.col("games") >= F.lit(min_games))
    if season is not None:
        lines = lines.filter(F.col("season") == F.lit(season))
    cand = _candidates(lines, bios, position).withColumn("ws_div_48", F.col("ws") / F.lit(48.0))
    allowed = ["pts", "ts_pct", "per", "ws", "ws_div_48", "obpm", "dbpm", "bpm", "vorp",
               "trb", "ast", "stl", "blk", "games", "ws_per_48"]
    stat = sort_column(sort_by, allowed)
    ranked = _ranked(cand, _tie_break(stat, True), limit, season is None)
    metrics = ["pts", "ts_pct", "per", "ws", "ws_div_48", "obpm", "dbpm", "bpm", "vorp"]
    rank = F.col("rank").cast("int").alias("rank")
    pos = F.col("bio_position").alias("position")
    if season is None:
        return ranked.select("season", rank, "player", pos, *metrics)
    return ranked.select(rank, "player", pos, "season", *metrics)


def career_summary_search(current: DataFrame, bios: DataFrame, fragment: str) -> DataFrame:
    """Bio fields and unrounded career means of every bio whose name contains ``fragment``.

    Columns: name, position, height, weight, college, avg_points,
    avg_rebounds, avg_assists, avg_steals, avg_blocks, avg_ts_pct,
    seasons_played.  The fragment matches literally and case-sensitively.
    Grouped by the five bio fields, so namesakes with different bios each get
    the pooled means of the name; bios without lines give no row.
    """
    b = bios.filter(contains_literal("name", fragment)).select(
        "name", "position", "height", "weight", "college"
    )
    joined = b.join(current, b["name"] == current["player"])
    return joined.groupBy("name", "position", "height", "weight", "college").agg(
        F.avg("pts").alias("avg_points"),
        F.avg("trb").alias("avg_rebounds"),
        F.avg("ast").alias("avg_assists"),
        F.avg("stl").alias("avg_steals"),
        F.avg("blk").alias("avg_blocks"),
        F.avg("ts_pct").alias("avg_ts_pct"),
        F.countDistinct("season").alias("seasons_played"),
    )


def season_log_search(current: DataFrame, bios: DataFrame, fragment: str) -> DataFrame:
    """Raw season lines of every bio whose name contains ``fragment``.

    Columns: player, season, team, games, pts, trb, ast, stl, blk, fg_pct,
    fg3_pct, ft_pct, per, ws, vorp.  A line repeats once per matching bio row.
    The result is a set; callers that print it sort by season.
    """
    b = bios.filter(contains_literal("name", fragment)).select(F.col("name").alias("_bio_name"))
    joined = current.join(b, current["player"] == b["_bio_name"])
    cols = ["player", "season", "team", "games", "pts", "trb", "ast", "stl", "blk",
            "fg_pct", "fg3_pct", "ft_pct", "per", "ws", "vorp"]
    return joined.select(*cols)
