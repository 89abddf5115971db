"""Streaming jobs run to completion over a folder of tables.

Each function streams one source table of ``folder`` with an
``availableNow`` trigger -- everything present is processed, then the query
stops -- writes
into fresh output and checkpoint folders under the session's work folder and
returns the resulting table.  Rerunning the same query on the same
checkpoint resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxscore.plans.jobs import read_current_table
from boxscore.sources.storage import new_folder
from boxscore.sources.tables import read_table, table_path
from boxscore.streaming import evaluation, leaders, memory, seasons
from boxscore.streaming.sources import read_stream


def _folders(spark: SparkSession, label: str) -> tuple[str, str]:
    base = new_folder(spark, label)
    return f"{base}/table", f"{base}/checkpoint"


def season_corrections_stream_run(spark: SparkSession, folder: str) -> DataFrame:
    """Current season lines maintained by the corrections stream."""
    out, chk = _folders(spark, "corrections-stream")
    stream = read_stream(spark, table_path(folder, "season_lines"), "season_lines")
    seasons.start_corrections(stream, out, chk).awaitTermination()
    return read_current_table(spark, out)


def career_stats_stream_run(spark: SparkSession, folder: str) -> DataFrame:
    """Career means maintained by the career-stats stream."""
    out, chk = _folders(spark, "career-stream")
    stream = read_stream(spark, table_path(folder, "season_lines"), "season_lines")
    seasons.start_career_stats(stream, out, chk).awaitTermination()
    return seasons.read_career_stats(spark, out)


def season_leaders_stream_run(spark: SparkSession, folder: str) -> DataFrame:
    """The ten leading scorers' lines of each season and position, maintained by the leaderboard stream."""
    base = new_folder(spark, "leaders-stream")
    stream = read_stream(spark, table_path(folder, "season_lines"), "season_lines")
    bios = read_table(spark, folder, "player_bios")
    leaders.start_leaders(stream, bios, f"{base}/changes", f"{base}/leaders", f"{base}/checkpoint").awaitTermination()
    return leaders.read_leaders(spark, f"{base}/leaders")


def conversation_memory_stream_run(spark: SparkSession, folder: str) -> DataFrame:
    """Conversation memory maintained by the chat-turn stream."""
    out, chk = _folders(spark, "memory-stream")
    stream = read_stream(spark, table_path(folder, "chat_turns"), "chat_turns")
    memory.start_memory(stream, out, chk).awaitTermination()
    return memory.read_memory(spark, out)


def eval_scores_stream_run(spark: SparkSession, folder: str) -> DataFrame:
    """Response scores appended by the scoring stream."""
    out, chk = _folders(spark, "scores-stream")
    stream = read_stream(spark, table_path(folder, "agent_responses"), "agent_responses")
    cases = read_table(spark, folder, "test_cases")
    evaluation.start_scores(stream, cases, out, chk).awaitTermination()
    return spark.read.parquet(out)


def response_latency_hourly_run(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly latency figures maintained by the monitoring stream."""
    out, chk = _folders(spark, "latency-stream")
    stream = read_stream(spark, table_path(folder, "agent_responses"), "agent_responses")
    evaluation.start_latency(stream, out, chk).awaitTermination()
    return evaluation.read_latency(spark, out)
