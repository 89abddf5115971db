"""Data-quality reports on the name link between biographies and season lines.

Every analysis joins on the exact name, so namesakes pool their lines, an
orphan name is "not found", and a trailing space or ``*`` silently splits a
player in two.  These reports make those cases visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxscore.functions.text import normalized_name
from boxscore.sources.tables import is_total

COUNTED_FIELDS = ["games", "minutes", "pts", "trb", "ast", "stl", "blk"]


def namesake_report(bios: DataFrame) -> DataFrame:
    """Names carried by two or more distinct biographies.

    Columns: name, bios, positions, first_start, last_end.  Exact repeated
    rows count once.
    """
    distinct = bios.distinct()
    agg = distinct.groupBy("name").agg(
        F.count("*").alias("bios"),
        F.array_sort(F.collect_set("position")).alias("positions"),
        F.min("year_start").alias("first_start"),
        F.max("year_end").alias("last_end"),
    )
    return agg.filter(F.col("bios") >= 2)


def orphan_names(current: DataFrame, bios: DataFrame) -> DataFrame:
    """Names present in only one of the two sources.

    Columns: name, kind, lines.  ``stats_only`` names have current lines but
    no biography (``lines`` counts them); ``bio_only`` names have a biography
    but no line (``lines`` = 0).
    """
    line_counts = current.groupBy(F.col("player").alias("name")).agg(F.count("*").alias("lines"))
    bio_names = bios.select("name").distinct()
    stats_only = line_counts.join(bio_names, "name", "left_anti").select(
        "name", F.lit("stats_only").alias("kind"), "lines"
    )
    bio_only = bio_names.join(line_counts, "name", "left_anti").select(
        "name", F.lit("bio_only").alias("kind"), F.lit(0).cast("bigint").alias("lines")
    )
    return stats_only.unionByName(bio_only)


def bio_span_violations(current: DataFrame, bios: DataFrame) -> DataFrame:
    """Lines whose season lies outside every career span of the name's biographies.

    Columns: row_id, player, season, min_start, max_end.  A name's spans are
    collected once per name (a handful of biographies), so the check is an
    equi-join plus an array test rather than a range join.
    """
    spans = (
        bios.filter(F.col("year_start").isNotNull() & F.col("year_end").isNotNull())
        .groupBy(F.col("name").alias("player"))
        .agg(
            F.collect_set(F.struct("year_start", "year_end")).alias("_spans"),
            F.min("year_start").alias("min_start"),
            F.max("year_end").alias("max_end"),
        )
    )
    lines = current.filter(F.col("season").isNotNull()).select("row_id", "player", "season")
    joined = lines.join(spans, "player")
    inside = F.exists(
        "_spans", lambda s: (F.col("season") >= s["year_start"]) & (F.col("season") <= s["year_end"])
    )
    return joined.filter(~inside).select("row_id", "player", "season", "min_start", "max_end")


def tot_row_consistency(current: DataFrame) -> DataFrame:
    """Fields where a traded player's ``TOT`` line differs from the sum of its team lines.

    Columns: player, season, field, tot_value, team_sum.  A (player, season)
    group is compared if it has one ``TOT`` line and at least one other line;
    a group with several ``TOT`` lines reports one ``tot_lines`` row with
    their count.
    """
    tot = is_total()
    other = ~tot | F.col("team").isNull()
    agg = current.groupBy("player", "season").agg(
        F.sum(tot.cast("int")).alias("_tots"),
        F.sum(other.cast("int")).alias("_others"),
        *[F.max(F.when(tot, F.col(c).cast("double"))).alias(f"_t_{c}") for c in COUNTED_FIELDS],
        *[F.sum(F.when(other, F.col(c).cast("double"))).alias(f"_s_{c}") for c in COUNTED_FIELDS],
    )
    single = agg.filter((F.col("_tots") == 1) & (F.col("_others") >= 1)).select(
        "player",
        "season",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("field"),
                        F.col(f"_t_{c}").alias("tot_value"),
                        F.col(f"_s_{c}").alias("team_sum"),
                    )
                    for c in COUNTED_FIELDS
                ]
            )
        ).alias("_f"),
    ).select("player", "season", "_f.*")
    single = single.filter(~F.col("tot_value").eqNullSafe(F.col("team_sum")))
    several = agg.filter(F.col("_tots") > 1).select(
        "player",
        "season",
        F.lit("tot_lines").alias("field"),
        F.col("_tots").cast("double").alias("tot_value"),
        F.lit(None).cast("double").alias("team_sum"),
    )
    return single.unionByName(several)


def position_counts(bios: DataFrame) -> DataFrame:
    """Distinct biographies and names per exact position value, NULL included.

    Columns: position, bios, names.
    """
    return bios.distinct().groupBy("position").agg(
        F.count("*").alias("bios"), F.countDistinct("name").alias("names")
    )


def name_variants(bios: DataFrame, current_or_lines: DataFrame, places: DataFrame) -> DataFrame:
    """Groups of distinct names that differ only in case, surrounding spaces or trailing ``*``.

    Columns: normalized, variants, n.  Names come from biographies, season
    lines and birthplaces.
    """
    names = (
        bios.select(F.col("name").alias("v"))
        .unionByName(current_or_lines.select(F.col("player").alias("v")))
        .unionByName(places.select(F.col("player").alias("v")))
        .filter(F.col("v").isNotNull())
        .distinct()
    )
    grouped = names.groupBy(normalized_name("v").alias("normalized")).agg(
        F.array_sort(F.collect_list("v")).alias("variants")
    )
    return grouped.select("normalized", "variants", F.size("variants").cast("int").alias("n")).filter(
        F.col("n") >= 2
    )


def players_by_birthplace(places: DataFrame) -> DataFrame:
    """Players and birth-year range per (birth_state, birth_city).

    Columns: birth_state, birth_city, players, first_born, last_born.
    """
    return places.groupBy("birth_state", "birth_city").agg(
        F.count("*").alias("players"),
        F.min("born").alias("first_born"),
        F.max("born").alias("last_born"),
    )
