"""Fixed schemas of the six source tables.

Reading with an explicit schema keeps types stable across deliveries (a
column that happens to be all NULL in one file is still a double) and lets
Spark skip schema inference on large inputs.
"""

from __future__ import annotations

from pyspark.sql import types as T

PLAYER_BIOS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("year_start", T.IntegerType()),
        T.StructField("year_end", T.IntegerType()),
        T.StructField("position", T.StringType()),
        T.StructField("height", T.StringType()),
        T.StructField("weight", T.IntegerType()),
        T.StructField("college", T.StringType()),
        T.StructField("birth_date", T.StringType()),
    ]
)

# Double-typed stat columns of a season line, in table order.
SEASON_DOUBLES = [
    "pts", "trb", "ast", "stl", "blk",
    "fg_pct", "fg3_pct", "ft_pct", "ts_pct",
    "per", "ws", "ws_per_48", "obpm", "dbpm", "bpm", "vorp",
]

SEASON_LINES = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("player", T.StringType()),
        T.StructField("pos", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("team", T.StringType()),
        T.StructField("games", T.IntegerType()),
        T.StructField("minutes", T.IntegerType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in SEASON_DOUBLES]
    + [T.StructField("ingested_at", T.TimestampType())]
)

PLAYER_PLACES = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("player", T.StringType()),
        T.StructField("height_cm", T.IntegerType()),
        T.StructField("weight_kg", T.IntegerType()),
        T.StructField("college", T.StringType()),
        T.StructField("born", T.IntegerType()),
        T.StructField("birth_city", T.StringType()),
        T.StructField("birth_state", T.StringType()),
    ]
)

TEST_CASES = T.StructType(
    [
        T.StructField("case_name", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("success_criteria", T.ArrayType(T.StringType())),
    ]
)

AGENT_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("case_name", T.StringType()),
        T.StructField("agent_version", T.StringType()),
        T.StructField("response", T.StringType()),
        T.StructField("response_time", T.DoubleType()),
        T.StructField("started_at", T.TimestampType()),
    ]
)

CHAT_TURNS = T.StructType(
    [
        T.StructField("conv_id", T.LongType()),
        T.StructField("turn", T.LongType()),
        T.StructField("role", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "player_bios": PLAYER_BIOS,
    "season_lines": SEASON_LINES,
    "player_places": PLAYER_PLACES,
    "test_cases": TEST_CASES,
    "agent_responses": AGENT_RESPONSES,
    "chat_turns": CHAT_TURNS,
}
