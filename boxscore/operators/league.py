"""League, team and season context built on resolved lines.

Most of these count a traded player's season once, through its ``TOT``
line (see :func:`boxscore.sources.tables.resolved_lines`).  Team totals are
the exception: they need the per-team lines and leave ``TOT`` out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from boxscore.sources.tables import first_bios, is_total

HEADLINE_STATS = ["pts", "trb", "ast", "stl", "blk", "per", "ws"]


def traded_player_seasons(current: DataFrame) -> DataFrame:
    """Player seasons with a ``TOT`` line, the teams played for and a games check.

    Columns: player, season, teams, n_teams, tot_games, team_games,
    games_match.  ``teams`` are the distinct codes of the other lines in
    binary order; ``games_match`` compares the ``TOT`` games with the sum over
    the team lines (NULL if either side is NULL).
    """
    tot = is_total()
    grouped = current.groupBy("player", "season").agg(
        F.max(tot.cast("int")).alias("_has_tot"),
        F.array_sort(F.collect_set(F.when(~tot, F.col("team")))).alias("teams"),
        F.sum(F.when(tot, F.col("games"))).alias("tot_games"),
        F.sum(F.when(~tot | F.col("team").isNull(), F.col("games"))).alias("team_games"),
    )
    return grouped.filter(F.col("_has_tot") == 1).select(
        "player",
        "season",
        "teams",
        F.size("teams").cast("int").alias("n_teams"),
        F.col("tot_games").cast("bigint").alias("tot_games"),
        F.col("team_games").cast("bigint").alias("team_games"),
        (F.col("tot_games") == F.col("team_games")).alias("games_match"),
    )


def team_season_totals(current: DataFrame) -> DataFrame:
    """Roster size and summed box-score totals per team and season.

    Columns: team, season, players, games, pts, trb, ast, stl, blk, ws.
    ``TOT`` and NULL-team lines are left out; sums skip NULLs.
    """
    lines = current.filter(F.col("team").isNotNull() & ~is_total())
    return lines.groupBy("team", "season").agg(
        F.countDistinct("player").alias("players"),
        F.sum("games").cast("bigint").alias("games"),
        *[F.sum(c).alias(c) for c in ["pts", "trb", "ast", "stl", "blk", "ws"]],
    )


def league_season_averages(resolved: DataFrame) -> DataFrame:
    """League-wide context per season over resolved lines.

    Columns: season, players, pts_per_game, avg_pts, avg_trb, avg_ast,
    avg_ts_pct, avg_per, avg_ws.  ``pts_per_game`` is summed points over
    summed games on lines where both are known.
    """
    both = F.col("pts").isNotNull() & F.col("games").isNotNull()
    agg = resolved.filter(F.col("season").isNotNull()).groupBy("season").agg(
        F.countDistinct("player").alias("players"),
        F.sum(F.when(both, F.col("pts"))).alias("_p"),
        F.sum(F.when(both, F.col("games"))).alias("_g"),
        *[F.avg(c).alias(f"avg_{c}") for c in ["pts", "trb", "ast", "ts_pct", "per", "ws"]],
    )
    return agg.select(
        "season",
        "players",
        F.when(F.col("_g") != 0, F.col("_p") / F.col("_g")).alias("pts_per_game"),
        *[f"avg_{c}" for c in ["pts", "trb", "ast", "ts_pct", "per", "ws"]],
    )


def player_vs_league(resolved: DataFrame) -> DataFrame:
    """Each resolved line's pts, per and ts_pct as percent above or below the
    season's league mean.

    Columns: row_id, player, season, pts_vs_league, per_vs_league,
    ts_pct_vs_league.  League means are a small per-season aggregate joined
    back on the season.
    """
    lines = resolved.filter(F.col("season").isNotNull())
    means = lines.groupBy("season").agg(*[F.avg(c).alias(f"_m_{c}") for c in ["pts", "per", "ts_pct"]])
    joined = lines.join(means, "season")

    def vs(c: str):
        m = F.col(f"_m_{c}")
        return F.when(m != 0, (F.col(c) / m - F.lit(1.0)) * F.lit(100.0)).alias(f"{c}_vs_league")

    return joined.select("row_id", "player", "season", vs("pts"), vs("per"), vs("ts_pct"))


def era_position_averages(current: DataFrame, bios: DataFrame) -> DataFrame:
    """Mean season stats per decade and first-bio position.

    Columns: decade, position, players, avg_pts, avg_trb, avg_ast, avg_stl,
    avg_blk, avg_ts_pct, avg_per.  Lines without a biography are left out;
    a NULL position forms its own group.
    """
    first = first_bios(bios).select(F.col("name").alias("player"), "position")
    lines = current.filter(F.col("season").isNotNull()).join(first, "player")
    lines = lines.withColumn("decade", (F.col("season") - F.pmod(F.col("season"), F.lit(10))).cast("int"))
    stats = ["pts", "trb", "ast", "stl", "blk", "ts_pct", "per"]
    return lines.groupBy("decade", "position").agg(
        F.countDistinct("player").alias("players"),
        *[F.avg(c).alias(f"avg_{c}") for c in stats],
    )


SEASON_BLOCK = 8  # seasons per block when pairing a player's consecutive lines


def season_deltas(resolved: DataFrame, block: int = SEASON_BLOCK) -> DataFrame:
    """Season-over-season change of pts, per and ws for every player.

    Columns: row_id, player, season, prev_season, pts_change, per_change,
    ws_change.  The preceding line is the previous resolved line of the
    name by season, then row_id; a gap year is not filled.  ``lag`` runs
    inside blocks of ``block`` seasons per player; the first line of a block
    takes the last line of the player's previous non-empty block from the
    small per-block table, so a name with very many lines is spread over many
    tasks.
    """
    vals = ["season", "row_id", "pts", "per", "ws"]
    lines = resolved.filter(F.col("season").isNotNull()).withColumn(
        "_blk", F.floor(F.col("season") / F.lit(block))
    )
    w = W.partitionBy("player", "_blk").orderBy("season", "row_id")
    inner = lines.select("player", "_blk", *vals, *[F.lag(c).over(w).alias(f"_p_{c}") for c in vals])
    lasts = lines.groupBy("player", "_blk").agg(F.max(F.struct(*vals)).alias("_last"))
    previous = lasts.select(
        "player", "_blk", F.lag("_last").over(W.partitionBy("player").orderBy("_blk")).alias("_prev_last")
    )
    stitched = inner.join(previous, ["player", "_blk"]).withColumn("_inside", F.col("_p_row_id").isNotNull())
    prev = {c: F.when(F.col("_inside"), F.col(f"_p_{c}")).otherwise(F.col(f"_prev_last.{c}")) for c in vals}
    return stitched.select(
        "row_id",
        "player",
        "season",
        prev["season"].alias("prev_season"),
        *[(F.col(c) - prev[c]).alias(f"{c}_change") for c in ["pts", "per", "ws"]],
    )


def career_peaks(resolved: DataFrame) -> DataFrame:
    """Each player's best season by pts, per and ws.

    Columns: player, best_pts, best_pts_season, best_per, best_per_season,
    best_ws, best_ws_season.  The best value is the largest non-NULL one and
    its season the earliest where it occurs.  ``max`` over a (value,
    -season) struct finds both in one partial aggregation per player.
    """
    lines = resolved.filter(F.col("season").isNotNull())
    aggs = []
    for c in ["pts", "per", "ws"]:
        aggs.append(
            F.max(F.when(F.col(c).isNotNull(), F.struct(F.col(c).alias("v"), (-F.col("season")).alias("s")))).alias(f"_{c}")
        )
    agg = lines.groupBy("player").agg(*aggs)
    out = ["player"]
    for c in ["pts", "per", "ws"]:
        out += [F.col(f"_{c}.v").alias(f"best_{c}"), (-F.col(f"_{c}.s")).cast("int").alias(f"best_{c}_season")]
    return agg.select(*out)


def career_totals(resolved: DataFrame) -> DataFrame:
    """Career totals and span per player, traded seasons counted once.

    Columns: player, seasons, first_season, last_season, games, pts, trb,
    ast, stl, blk, ws.
    """
    return resolved.groupBy("player").agg(
        F.countDistinct("season").alias("seasons"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.sum("games").cast("bigint").alias("games"),
        *[F.sum(c).alias(c) for c in ["pts", "trb", "ast", "stl", "blk", "ws"]],
    )


def season_leaders_by_stat(resolved: DataFrame) -> DataFrame:
    """The leading resolved line of every season for each headline stat.

    Columns: season, stat, player, team, value, row_id.  Ties go by player,
    then row_id.  The lines are unpivoted to (season, stat, value) rows and
    reduced with ``max`` over a (value, player, row_id) ordering key, a
    partial aggregation per (season, stat) -- no season's lines are gathered
    in one place.
    """
    lines = resolved.filter(F.col("season").isNotNull())
    long = lines.select(
        "season",
        "player",
        "team",
        "row_id",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("stat"), F.col(c).alias("value")) for c in HEADLINE_STATS])
        ).alias("_s"),
    ).select("season", "player", "team", "row_id", "_s.stat", "_s.value")
    long = long.filter(F.col("value").isNotNull())
    # min over (-value, player, row_id) picks the largest value, then the
    # smallest player and row_id.
    key = F.struct(
        (-F.col("value")).alias("nv"),
        F.col("player").alias("player"),
        F.col("row_id").alias("row_id"),
        F.col("team").alias("team"),
        F.col("value").alias("value"),
    )
    best = long.groupBy("season", "stat").agg(F.min(key).alias("_b"))
    return best.select(
        "season", "stat", F.col("_b.player").alias("player"), F.col("_b.team").alias("team"),
        F.col("_b.value").alias("value"), F.col("_b.row_id").alias("row_id"),
    )


def league_stat_quantiles_approx(resolved: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of pts per season.

    Columns: season, n, p25, p50, p75, p90.  ``percentile_approx`` keeps a
    mergeable sketch per season (relative rank error about 1/accuracy), so
    the per-season values never need to be sorted in one task.
    """
    lines = resolved.filter(F.col("season").isNotNull() & F.col("pts").isNotNull())
    agg = lines.groupBy("season").agg(
        F.count("*").alias("n"),
        F.percentile_approx("pts", [0.25, 0.5, 0.75, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "season", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])]
    )


def distinct_players_per_season_approx(current: DataFrame, log_entries: int = 14) -> DataFrame:
    """Approximate distinct players and teams per season.

    Columns: season, players, teams.  Each count is a theta sketch of up to
    ``2 ** log_entries`` hashes, merged per season: exact until the sketch is
    full, then within about two percent.
    """
    team = F.when(~is_total(), F.col("team"))
    count = lambda c: F.theta_sketch_estimate(F.theta_sketch_agg(c, log_entries)).cast("bigint")
    lines = current.filter(F.col("season").isNotNull())
    return lines.groupBy("season").agg(count(F.col("player")).alias("players"), count(team).alias("teams"))


def team_roster_changes(current: DataFrame) -> DataFrame:
    """Players joining, leaving and staying on each team from one season to the next.

    Columns: team, season, joined, left, kept.  Rosters are the distinct
    players of a team's lines in a season (``TOT`` and NULL teams left out).
    ``joined`` counts this season's players who were not on the roster the
    season before, ``left`` the previous season's players who are not on it
    now, and ``kept`` those on both.  One row per team and season with a
    roster; a team's first season counts everyone as joined.  Each roster is
    matched to the previous season's by an outer join on (team, season,
    player), so no roster is ever gathered in one place.
    """
    roster = (
        current.filter(F.col("team").isNotNull() & ~is_total() & F.col("season").isNotNull())
        .select("team", "season", "player")
        .distinct()
    )
    now = roster.withColumn("_now", F.lit(1))
    before = roster.select("team", (F.col("season") + 1).alias("season"), "player").withColumn("_before", F.lit(1))
    both = now.join(before, ["team", "season", "player"], "full")
    counted = both.groupBy("team", "season").agg(
        F.sum(F.when(F.col("_now").isNotNull() & F.col("_before").isNull(), 1).otherwise(0)).alias("joined"),
        F.sum(F.when(F.col("_now").isNull() & F.col("_before").isNotNull(), 1).otherwise(0)).alias("left"),
        F.sum(F.when(F.col("_now").isNotNull() & F.col("_before").isNotNull(), 1).otherwise(0)).alias("kept"),
        F.max(F.col("_now").isNotNull()).alias("_has_roster"),
    )
    return counted.filter(F.col("_has_roster")).select(
        "team", "season", *[F.col(c).cast("bigint").alias(c) for c in ["joined", "left", "kept"]]
    )
