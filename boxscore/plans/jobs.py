"""Batch jobs that write tables: upsert of season lines, the nightly player
refresh, evaluation-run reports and the schema snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.operators import biographies
from boxscore.operators.careers import career_features
from boxscore.operators.cohorts import player_strengths, position_baselines
from boxscore.operators.conversations import chat_turns_dedupe
from boxscore.operators.evaluation import run_summaries, scored_pairs
from boxscore.operators.preview import schema_sample_snapshot
from boxscore.sources.schemas import SEASON_LINES
from boxscore.sources.storage import publish, read_published
from boxscore.sources.tables import current_lines, latest_per_row_id, requested_names


def upsert_season_lines(deliveries: DataFrame, table_path: str) -> DataFrame:
    """Merge deliveries into the season-lines table at ``table_path``; returns its current lines.

    The table is a folder of versions that only grows: a merge appends the
    newest version of each delivered ``row_id``, and :func:`read_current_table`
    picks the newest of all.  So a small delivery writes little, a stop at any
    point loses nothing, and merging the same deliveries again, in any order
    or split into any batches, gives the same lines.
    """
    latest_per_row_id(deliveries).write.mode("append").parquet(table_path)
    return read_current_table(deliveries.sparkSession, table_path)


def read_current_table(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per ``row_id`` of a season-lines table: the version with the greatest ``ingested_at``."""
    return latest_per_row_id(spark.read.schema(SEASON_LINES).parquet(table_path))


def compact_season_lines(spark: SparkSession, table_path: str, out_root: str) -> str:
    """Publish the current lines without older versions.

    Returns the new folder, which can take the place of ``table_path`` in
    later merges.  Do this between deliveries, not while a merge is unfinished.
    """
    return publish(read_current_table(spark, table_path), out_root, "season_lines")


def careers_by_biography(lines: DataFrame, bios: DataFrame, out_root: str) -> DataFrame:
    """Publish career means per biography, and the lines that fit no biography or several with the reason.

    Writes ``careers_by_biography`` and ``unassigned_season_lines`` under
    ``out_root`` and returns the first.  Every current line with a season
    counts in exactly one of them.
    """
    current = current_lines(lines).filter(F.col("season").isNotNull()).checkpoint()
    fitting = biographies.fitting_biographies(current, bios).checkpoint()
    publish(biographies.unassigned_lines(current, fitting), out_root, "unassigned_season_lines")
    publish(biographies.careers_by_biography(current, bios, fitting), out_root, "careers_by_biography")
    return read_published(lines.sparkSession, out_root, "careers_by_biography")


def nightly_player_refresh(
    lines: DataFrame, bios: DataFrame, out_root: str
) -> DataFrame:
    """Recompute all-player career features, position baselines and strengths.

    Publishes three tables under ``out_root`` -- ``career_features``,
    ``position_baselines`` and ``player_strengths`` -- each as a new version,
    so readers never see a half-written refresh and a rerun is idempotent.
    The current lines are checkpointed once and shared by all three.
    Returns the published career features.
    """
    spark = lines.sparkSession
    current = current_lines(lines).checkpoint()
    names = requested_names(bios, current)
    publish(career_features(current), out_root, "career_features")
    publish(position_baselines(current, bios), out_root, "position_baselines")
    publish(player_strengths(current, bios, names), out_root, "player_strengths")
    return read_published(spark, out_root, "career_features")


def evaluation_run_report(test_cases: DataFrame, responses: DataFrame, out_root: str) -> DataFrame:
    """Score every recorded run and write per-case results and run summaries as JSON.

    ``out_root/case_results`` holds one JSON object per scored (response,
    case) with its criterion flags; ``out_root/run_summaries`` one per run
    with a ``timestamp`` of the report.  Returns the run summaries.
    """
    pairs = scored_pairs(test_cases, responses)
    flags = F.transform(
        "success_criteria",
        lambda c: F.struct(
            c.alias("criterion"),
            F.coalesce(F.lower(F.col("response")).contains(F.lower(c)), F.lit(False)).alias("met"),
        ),
    )
    cases = pairs.select(
        "run_id",
        F.col("case_name").alias("test_name"),
        "query",
        "response",
        flags.alias("success_criteria_met"),
        "success_rate",
        "response_time",
    )
    cases.write.mode("errorifexists").json(f"{out_root.rstrip('/')}/case_results")
    summary = run_summaries(test_cases, responses)
    stamped = summary.withColumn("timestamp", F.current_timestamp())
    stamped.write.mode("errorifexists").json(f"{out_root.rstrip('/')}/run_summaries")
    return summary


def snapshot_schemas(tables: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Publish the schema-and-samples snapshot with the time it was taken."""
    snap = schema_sample_snapshot(tables)
    spark = snap.sparkSession
    publish(snap.withColumn("snapshot_at", F.current_timestamp()), out_root, "schema_snapshot")
    return read_published(spark, out_root, "schema_snapshot").drop("snapshot_at")


def publish_clean_turns(turns: DataFrame, out_root: str) -> DataFrame:
    """Publish the chat log without retries and with normalised roles; returns it as written."""
    publish(chat_turns_dedupe(turns), out_root, "chat_turns")
    return read_published(turns.sparkSession, out_root, "chat_turns")
