"""Answers to the assistant's analysis tool calls.

:func:`answer_calls` answers a whole batch of calls as one Spark job: the
six analyses run once for the names in the batch and each call gets its
answer as a JSON document -- a string, an object or a list, or an object
with an ``error`` message -- shaped like the tool's return value.

:class:`PlayerLookup` is the interactive form with the six tool signatures.
It is the only place in the package that collects, and each call collects
one small answer.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxscore.operators.careers import (
    career_features,
    career_stats,
    compare_players,
    player_profile,
    season_progression,
)
from boxscore.operators.cohorts import player_strengths, similar_players, similar_to

FUNCTIONS = [
    "get_player_profile",
    "get_player_career_stats",
    "find_similar_players",
    "get_player_season_progression",
    "analyze_player_strengths",
    "compare_players",
]


#: What the analyses read of the season lines.
LINE_COLUMNS = [
    "row_id", "player", "season", "team", "games", "pts", "trb", "ast", "stl", "blk",
    "fg_pct", "fg3_pct", "ft_pct", "ts_pct", "per", "ws",
]


def _names(calls: DataFrame, fn: str) -> DataFrame:
    return calls.filter(F.col("function") == fn).select(F.col("player1").alias("name")).distinct()


def _json(value):
    """JSON text that keeps NULL fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def _json_string(text):
    """A string column as a JSON string literal (quoted and escaped)."""
    arr = _json(F.array(text))
    return F.substring(arr, F.lit(2), F.length(arr) - 2)


def _error_or(obj, error_col: str = "error"):
    return F.when(F.col(error_col).isNotNull(), _json(F.struct(F.col(error_col).alias("error")))).otherwise(
        _json(obj)
    )


def _similar_in_bulk(current: DataFrame, bios: DataFrame, names: DataFrame, k: int, features: DataFrame) -> DataFrame:
    """Search for all players at once, which pays when the batch names many of them."""
    return similar_players(current, bios, k, features=features).join(names.select(F.col("name").alias("target")), "target", "left_semi")


def _without_name() -> Column:
    """What each function says to a call without a name, which no player has."""
    one, two = (F.coalesce(c, F.lit("None")) for c in ("player1", "player2"))
    error = lambda text, *names: F.struct(F.format_string(text, *names).alias("error"))
    said = {
        "get_player_profile": _json_string(F.format_string("No profile found for %s.", one)),
        "get_player_career_stats": _json(error("No stats found for %s.", one)),
        "get_player_season_progression": _json(F.array(error("No season stats found for %s.", one))),
        "find_similar_players": _json(F.array(error("No stats found for %s.", one))),
        "analyze_player_strengths": _json(error("No position data found for %s.", one)),
        "compare_players": _json(error("Could not find stats for both %s and %s.", one, two)),
    }
    missing = F.col("player1").isNull() | ((F.col("function") == "compare_players") & F.col("player2").isNull())
    return F.coalesce(*[F.when(missing & (F.col("function") == name), answer) for name, answer in said.items()])


def answer_calls(
    current: DataFrame, bios: DataFrame, calls: DataFrame, k: int = 5, functions: list[str] = FUNCTIONS, similar=_similar_in_bulk,
    features: DataFrame | None = None, restrict: bool = True,
) -> DataFrame:
    """Answer a batch of tool calls.

    ``calls`` has columns function, player1 and player2 (player2 only for
    ``compare_players``).  Output columns: function, player1, player2,
    answer (a JSON document).  Calls to an unknown function get an error.
    Only the analyses in ``functions`` are planned; ``similar`` searches for
    similar players (:func:`boxscore.operators.cohorts.similar_to` suits a
    batch with few names).  A batch about (nearly) all players can give their
    checkpointed ``features`` (:func:`boxscore.operators.careers.career_features`),
    which four of the analyses read, and spare the search for the named
    players' lines with ``restrict=False``.
    """
    features = career_features(current) if features is None else features
    answers = []

    if "get_player_profile" in functions:
        names = _names(calls, "get_player_profile")
        prof = player_profile(bios, names).select(
            F.lit("get_player_profile").alias("function"),
            F.col("name").alias("player1"),
            _json_string(F.coalesce("profile", "error")).alias("answer"),
        )
        answers.append(prof)

    if "get_player_career_stats" in functions:
        names = _names(calls, "get_player_career_stats")
        cs = career_stats(current, names, restrict)
        stats_cols = ["player", "seasons", "ppg", "rpg", "apg", "fg_pct", "fg3_pct", "ft_pct", "win_shares"]
        answers.append(
            cs.select(
                F.lit("get_player_career_stats").alias("function"),
                F.col("player").alias("player1"),
                _error_or(F.struct(*stats_cols)).alias("answer"),
            )
        )

    if "get_player_season_progression" in functions:
        names = _names(calls, "get_player_season_progression")
        prog = season_progression(current, names, restrict)
        season_cols = ["season", "team", "games", "ppg", "rpg", "apg", "spg", "bpg",
                       "fg_pct", "fg3_pct", "ft_pct", "per", "win_shares"]
        prog_grouped = prog.groupBy("player").agg(
            F.first("error", ignorenulls=True).alias("error"),
            F.array_sort(F.collect_list(F.struct("seq", *season_cols))).alias("_rows"),
        )
        answers.append(
            prog_grouped.select(
                F.lit("get_player_season_progression").alias("function"),
                F.col("player").alias("player1"),
                F.when(
                    F.col("error").isNotNull(), _json(F.array(F.struct(F.col("error").alias("error"))))
                )
                .otherwise(_json(F.transform("_rows", lambda r: r.dropFields("seq"))))
                .alias("answer"),
            )
        )

    if "find_similar_players" in functions:
        names = _names(calls, "find_similar_players")
        sim = similar(current, bios, names, k, features)
        sim_grouped = sim.groupBy("target").agg(
            F.first("error", ignorenulls=True).alias("error"),
            F.array_sort(
                F.collect_list(
                    F.when(F.col("rank").isNotNull(), F.struct("rank", "player", "similarity_score", "ppg", "rpg", "apg"))
                )
            ).alias("_rows"),
        )
        feats = features.select(F.col("player").alias("target"), F.lit(True).alias("_has"))
        sim_all = names.select(F.col("name").alias("target")).join(sim_grouped, "target", "left").join(
            feats, "target", "left"
        )
        answers.append(
            sim_all.select(
                F.lit("find_similar_players").alias("function"),
                F.col("target").alias("player1"),
                F.when(
                    F.col("_has").isNull(),
                    _json(F.array(F.struct(F.format_string("No stats found for %s.", F.col("target")).alias("error")))),
                )
                .when(F.col("error").isNotNull(), _json(F.array(F.struct(F.col("error").alias("error")))))
                .otherwise(
                    _json(F.coalesce(F.transform("_rows", lambda r: r.dropFields("rank")), F.array()))
                )
                .alias("answer"),
            )
        )

    if "analyze_player_strengths" in functions:
        names = _names(calls, "analyze_player_strengths")
        st = player_strengths(current, bios, names, features)
        vs = F.struct(
            *[
                F.struct(
                    F.col(f"{m}_player").alias("player"),
                    F.col(f"{m}_position_avg").alias("position_avg"),
                    F.col(f"{m}_pct_difference").alias("pct_difference"),
                ).alias(m)
                for m in ["ppg", "rpg", "apg", "per"]
            ]
        )
        answers.append(
            st.select(
                F.lit("analyze_player_strengths").alias("function"),
                F.col("player").alias("player1"),
                _error_or(
                    F.struct("player", "position", "strengths", "weaknesses", vs.alias("stats_vs_position"))
                ).alias("answer"),
            )
        )

    answers = [a.withColumn("player2", F.lit(None).cast("string")) for a in answers]

    if "compare_players" in functions:
        pairs = calls.filter(F.col("function") == "compare_players").select("player1", "player2").distinct()
        cmp = compare_players(features, bios, pairs)
        cmp_grouped = cmp.groupBy("player1", "player2", "position1", "position2").agg(
            F.map_from_entries(
                F.collect_list(
                    F.struct(
                        "metric",
                        F.struct(
                            F.col("value1").alias("player1"),
                            F.col("value2").alias("player2"),
                            "difference",
                        ),
                    )
                )
            ).alias("career_stats")
        )
        cmp_doc = cmp_grouped.select(
            "player1",
            "player2",
            _json(
                F.struct(
                    F.struct(
                        F.struct(F.col("player1").alias("name"), F.col("position1").alias("position")).alias("player1"),
                        F.struct(F.col("player2").alias("name"), F.col("position2").alias("position")).alias("player2"),
                    ).alias("players"),
                    "career_stats",
                )
            ).alias("_doc"),
        )
        cmp_all = pairs.join(cmp_doc, ["player1", "player2"], "left").select(
            F.lit("compare_players").alias("function"),
            "player1",
            "player2",
            F.coalesce(
                F.col("_doc"),
                _json(
                    F.struct(
                        F.format_string(
                            "Could not find stats for both %s and %s.", F.col("player1"), F.col("player2")
                        ).alias("error")
                    )
                ),
            ).alias("answer"),
        )
        answers.append(cmp_all)

    out = reduce(DataFrame.unionByName, answers)
    keyed = calls.select("function", "player1", "player2").distinct()
    single = keyed.filter(F.col("function") != "compare_players").join(
        out.drop("player2"), ["function", "player1"], "left"
    )
    double = keyed.filter(F.col("function") == "compare_players").join(
        out.filter(F.col("function") == "compare_players"), ["function", "player1", "player2"], "left"
    )
    both = single.unionByName(double)
    return both.withColumn(
        "answer",
        F.coalesce(
            F.col("answer"),
            _without_name(),
            _json(F.struct(F.format_string("Unknown function %s.", F.col("function")).alias("error"))),
        ),
    )


class PlayerLookup:
    """The six analysis tools with their interactive signatures.

    Each method builds the one-name plan, collects its small answer and
    returns a string, dict or list like the tool it stands for.
    """

    def __init__(self, current: DataFrame, bios: DataFrame):
        self.current = current
        self.bios = bios
        self.spark = current.sparkSession

    def _ask(self, function: str, player1: str, player2: str | None = None, limit: int = 5):
        calls = self.spark.createDataFrame(
            [(function, player1, player2)], "function string, player1 string, player2 string"
        )
        row = answer_calls(self.current, self.bios, calls, limit, [function], similar_to).first()
        return json.loads(row["answer"])

    def get_player_profile(self, name: str) -> str:
        return self._ask("get_player_profile", name)

    def get_player_career_stats(self, name: str) -> dict:
        return self._ask("get_player_career_stats", name)

    def find_similar_players(self, name: str, limit: int = 5) -> list:
        return self._ask("find_similar_players", name, limit=limit)

    def get_player_season_progression(self, name: str) -> list:
        return self._ask("get_player_season_progression", name)

    def analyze_player_strengths(self, name: str) -> dict:
        return self._ask("analyze_player_strengths", name)

    def compare_players(self, player1: str, player2: str) -> dict:
        return self._ask("compare_players", player1, player2)
