"""Per-player career analyses: features, averages, profiles, progressions and
pairwise comparisons.

All means are plain means of the season-line values (``AVG(pts)``), never
divided or weighted by games: they are "per game" only if the input already
is.  Every current line counts -- a traded player's team lines and ``TOT``
line all enter the means, while a season with several lines is counted once
in ``seasons``.  Names match exactly: case, spaces, accents and a trailing
``*`` all make a different player, and namesakes pool their lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from boxscore.functions.rounding import r1
from boxscore.sources.storage import work_dir
from boxscore.sources.tables import first_bios

# Features of the career vector, in output order.
CAREER_FEATURES = ["pts", "trb", "ast", "stl", "blk", "ts_pct", "per", "ws"]


def _restrict(lines: DataFrame, names: DataFrame | None, restrict: bool = True) -> DataFrame:
    """Semi-join the lines to the requested names before any aggregation.

    Worth it when the names are a small part of all players; for a request
    that covers (nearly) every player, ``restrict=False`` skips the extra join.
    """
    if names is None or not restrict:
        return lines
    wanted = names.select(F.col("name").alias("_name")).distinct()
    return lines.join(wanted, lines["player"] == wanted["_name"], "left_semi")


def career_features(current: DataFrame, *more: Column) -> DataFrame:
    """Unrounded career means and distinct season count per player, and ``more`` aggregates.

    Columns: player, pts, trb, ast, stl, blk, ts_pct, per, ws, seasons.
    The mean of a feature skips NULLs and is NULL when nothing is left.
    This is the shared input of similarity, strengths and comparisons; callers
    that use it several times may ``persist`` it.
    """
    return current.groupBy("player").agg(
        *[F.avg(c).alias(c) for c in CAREER_FEATURES],
        # A distinct count would shuffle nearly every line once more than a set does.
        F.size(F.collect_set("season")).cast("long").alias("seasons"),
        *more,
    )


def _with_names(names: DataFrame, result: DataFrame, key: str) -> DataFrame:
    return names.select(F.col("name").alias(key)).distinct().join(result, key, "left")


def career_stats(current: DataFrame, names: DataFrame, restrict: bool = True) -> DataFrame:
    """Career season count and rounded means for every requested name.

    Columns: player, seasons, ppg, rpg, apg, fg_pct, fg3_pct, ft_pct,
    win_shares, error.  Shooting fractions are averaged, then shown x100;
    ``win_shares`` is the mean of ``ws`` per line, not a career sum.  A name
    without lines gets NULL values and ``No stats found for {name}.``.
    """
    agg = (
        _restrict(current, names, restrict)
        .groupBy("player")
        .agg(
            F.countDistinct("season").alias("seasons"),
            F.avg("pts").alias("pts"),
            F.avg("trb").alias("trb"),
            F.avg("ast").alias("ast"),
            F.avg("fg_pct").alias("fg_pct"),
            F.avg("fg3_pct").alias("fg3_pct"),
            F.avg("ft_pct").alias("ft_pct"),
            F.avg("ws").alias("ws"),
            F.lit(True).alias("_found"),
        )
    )
    out = _with_names(names, agg, "player")
    return out.select(
        "player",
        F.col("seasons").cast("bigint").alias("seasons"),
        r1("pts").alias("ppg"),
        r1("trb").alias("rpg"),
        r1("ast").alias("apg"),
        r1(F.col("fg_pct") * 100).alias("fg_pct"),
        r1(F.col("fg3_pct") * 100).alias("fg3_pct"),
        r1(F.col("ft_pct") * 100).alias("ft_pct"),
        r1("ws").alias("win_shares"),
        F.when(
            F.col("_found").isNull(),
            F.format_string("No stats found for %s.", F.col("player")),
        ).alias("error"),
    )


SEASON_BLOCK = 8  # seasons per block when numbering a player's lines


def number_in_order(df: DataFrame, key: str, block: Column, order: list[Column]) -> DataFrame:
    """Add ``seq``, the 1-based position of each row within its ``key`` in ``order``.

    ``block`` must be a coarsening of the first sort column (NULL first) so
    that blocks follow the order.  Rows are counted per (key, block) in a
    partial aggregation; the small table of block counts gives each block its
    offset, and ``row_number`` runs inside (key, block) windows.  A key that
    holds a large share of all rows is spread over many tasks.
    """
    d = df.withColumn("_blk", block)
    counts = d.groupBy(key, "_blk").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        key,
        "_blk",
        F.coalesce(
            F.sum("_n").over(
                W.partitionBy(key).orderBy(F.asc_nulls_first("_blk")).rowsBetween(W.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_before"),
    )
    offsets = offsets.withColumnsRenamed({key: "_okey", "_blk": "_oblk"})
    inner = d.withColumn("_in", F.row_number().over(W.partitionBy(key, "_blk").orderBy(*order)))
    # A NULL block (rows with a NULL first sort column) must meet its own offset.
    same = inner[key].eqNullSafe(offsets["_okey"]) & inner["_blk"].eqNullSafe(offsets["_oblk"])
    joined = inner.join(offsets, same).drop("_okey", "_oblk")
    return joined.withColumn("seq", F.col("_before") + F.col("_in")).drop("_blk", "_in", "_before")


def _text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("None"))


def player_profile(bios: DataFrame, names: DataFrame) -> DataFrame:
    """One-sentence biography for every requested name.

    Columns: name, profile, error.  The sentence comes from the name's first
    biography; a NULL field is printed as ``None``.  Without a biography the
    profile is NULL and the error reads ``No profile found for {name}.``.
    """
    first = first_bios(bios).withColumn("_found", F.lit(True))
    out = _with_names(names, first, "name")
    sentence = F.concat(
        F.col("name"), F.lit(" played from "), _text("year_start"),
        F.lit(" to "), _text("year_end"), F.lit(", stood "), _text("height"),
        F.lit(", weighed "), _text("weight"), F.lit(" lbs, and went to "),
        _text("college"), F.lit("."),
    )
    return out.select(
        "name",
        F.when(F.col("_found"), sentence).alias("profile"),
        F.when(
            F.col("_found").isNull(),
            F.format_string("No profile found for %s.", F.col("name")),
        ).alias("error"),
    )


def season_progression(current: DataFrame, names: DataFrame, restrict: bool = True) -> DataFrame:
    """Every line of every requested player, numbered in year order.

    Columns: player, seq, season, team, games, ppg, rpg, apg, spg, bpg,
    fg_pct, fg3_pct, ft_pct, per, win_shares, error.  ``seq`` runs by season,
    team, row_id ascending with NULLs first; stats are rounded to one place,
    shooting fractions shown x100.  A name without lines gets one row with
    ``No season stats found for {name}.``.

    Numbered lines never pass through a join that keeps a player's lines
    together, so one with very many of them is spread over many tasks.
    ``restrict=False`` numbers the lines of all players, named or not.
    """
    lines = _restrict(current, names, restrict)
    numbered = number_in_order(
        lines,
        "player",
        F.floor(F.col("season") / F.lit(SEASON_BLOCK)),
        [F.asc_nulls_first("season"), F.asc_nulls_first("team"), F.asc_nulls_first("row_id")],
    )
    found = numbered.select(
        "player",
        F.col("seq").cast("int").alias("seq"),
        "season",
        "team",
        "games",
        r1("pts").alias("ppg"),
        r1("trb").alias("rpg"),
        r1("ast").alias("apg"),
        r1("stl").alias("spg"),
        r1("blk").alias("bpg"),
        r1(F.col("fg_pct") * 100).alias("fg_pct"),
        r1(F.col("fg3_pct") * 100).alias("fg3_pct"),
        r1(F.col("ft_pct") * 100).alias("ft_pct"),
        r1("per").alias("per"),
        r1("ws").alias("win_shares"),
        F.lit(None).cast("string").alias("error"),
    )
    without = names.select(F.col("name").alias("player")).distinct().join(current.select("player").distinct(), "player", "left_anti")
    return found.unionByName(
        without.select("player", F.format_string("No season stats found for %s.", F.col("player")).alias("error")), allowMissingColumns=True
    )


# The nine comparison metrics: (metric, feature, scale applied to values and difference).
COMPARISON_METRICS = [
    ("ppg", "pts", 1.0),
    ("rpg", "trb", 1.0),
    ("apg", "ast", 1.0),
    ("spg", "stl", 1.0),
    ("bpg", "blk", 1.0),
    ("ts_pct", "ts_pct", 100.0),
    ("per", "per", 1.0),
    ("win_shares", "ws", 1.0),
]


def compare_players(features: DataFrame, bios: DataFrame, pairs: DataFrame) -> DataFrame:
    """Nine-metric side-by-side comparison of each (player1, player2) pair.

    Columns: player1, position1, player2, position2, metric, value1, value2,
    difference.  Values are rounded means; the difference is taken on the
    unrounded means and rounded afterwards (for ``ts_pct``: subtracted, then
    x100).  Positions come from each name's first biography, ``Unknown`` when
    it has none.  Pairs in which either player has no lines give no rows.
    """
    f = features.select("player", *CAREER_FEATURES, "seasons")
    f1 = f.select(*[F.col(c).alias(f"{c}_1") for c in f.columns])
    f2 = f.select(*[F.col(c).alias(f"{c}_2") for c in f.columns])
    pos = first_bios(bios).select(F.col("name"), F.col("position"), F.lit(True).alias("_bio"))
    p1 = pos.select(F.col("name").alias("player1"), F.col("position").alias("_pos1"), F.col("_bio").alias("_bio1"))
    p2 = pos.select(F.col("name").alias("player2"), F.col("position").alias("_pos2"), F.col("_bio").alias("_bio2"))
    joined = (
        pairs.select("player1", "player2")
        .join(f1, F.col("player1") == F.col("player_1"))
        .join(f2, F.col("player2") == F.col("player_2"))
        .join(p1, "player1", "left")
        .join(p2, "player2", "left")
    )
    rows = [
        F.struct(
            F.lit(metric).alias("metric"),
            r1(F.col(f"{feat}_1") * scale).alias("value1"),
            r1(F.col(f"{feat}_2") * scale).alias("value2"),
            r1((F.col(f"{feat}_1") - F.col(f"{feat}_2")) * scale).alias("difference"),
        )
        for metric, feat, scale in COMPARISON_METRICS
    ]
    rows.append(
        F.struct(
            F.lit("seasons_played").alias("metric"),
            F.col("seasons_1").cast("double").alias("value1"),
            F.col("seasons_2").cast("double").alias("value2"),
            (F.col("seasons_1") - F.col("seasons_2")).cast("double").alias("difference"),
        )
    )
    return joined.select(
        "player1",
        F.when(F.col("_bio1").isNull(), F.lit("Unknown")).otherwise(F.col("_pos1")).alias("position1"),
        "player2",
        F.when(F.col("_bio2").isNull(), F.lit("Unknown")).otherwise(F.col("_pos2")).alias("position2"),
        F.inline(F.array(*rows)),
    )


def consecutive_pairs(values: DataFrame, column: str) -> DataFrame:
    """Pair each distinct value of ``column`` with the next one in binary order.

    Columns: player1, player2.  Values are cut into ranges of about equal
    size, and ``lead`` runs inside each range in parallel.  The last value of
    a range is paired with the smallest value of the next one, found on the
    small table of ranges.  No step orders the whole set in one task, whatever
    the values have in common.  The ranges are checkpointed, because cutting
    anew could move their borders.
    """
    work_dir(values.sparkSession)  # registers a checkpoint folder where none is set
    v = values.select(F.col(column).alias("v")).filter(F.col("v").isNotNull()).distinct()
    v = v.repartitionByRange("v").withColumn("_g", F.spark_partition_id()).checkpoint()
    inner = v.withColumn("_next", F.lead("v").over(W.partitionBy("_g").orderBy("v")))
    bounds = v.groupBy("_g").agg(F.min("v").alias("_gmin"))
    bounds = bounds.withColumn("_gnext", F.lead("_gmin").over(W.orderBy("_g")))
    stitched = inner.join(bounds.select("_g", "_gnext"), "_g").select(
        F.col("v").alias("player1"),
        F.coalesce(F.col("_next"), F.col("_gnext")).alias("player2"),
    )
    return stitched.filter(F.col("player2").isNotNull())
