"""Ingestion jobs: raw deliveries in, clean tables (and quarantines) out.

Each job reads under the fixed schema of :mod:`boxscore.sources.schemas`,
applies only the cleaning its table needs, writes the clean table -- and the
rejected rows with a reason -- through :func:`boxscore.sources.storage.publish`
and returns the clean rows as written.  Text is stored exactly as read: no
trimming, case or Unicode change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from boxscore.sources.csv_files import read_csv
from boxscore.sources.schemas import SCHEMAS, TEST_CASES
from boxscore.sources.storage import publish, read_published
from boxscore.sources.tables import nan_to_null

SHOOTING_FRACTIONS = ["fg_pct", "fg3_pct", "ft_pct", "ts_pct"]


def read_source(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read a delivery of ``table`` under its fixed schema (parquet, csv or json)."""
    if fmt == "csv":
        return read_csv(spark, path, table)
    return spark.read.schema(SCHEMAS[table]).format(fmt).load(path)


def season_line_problem(df: DataFrame) -> Column:
    """Reason a non-blank season line is invalid, or NULL when it is valid."""
    bad_fraction = F.lit(False)
    for c in SHOOTING_FRACTIONS:
        bad_fraction = bad_fraction | F.coalesce((F.col(c) < 0) | (F.col(c) > 1), F.lit(False))
    return (
        F.when(F.col("player").isNull() | F.col("player").rlike(r"(?U)^\s*$"), F.lit("missing player"))
        .when(F.col("season").isNull(), F.lit("missing season"))
        .when(F.coalesce(F.col("games") < 0, F.lit(False)), F.lit("negative games"))
        .when(bad_fraction, F.lit("shooting fraction outside [0, 1]"))
    )


def clean_season_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a delivery into (clean lines, quarantined lines with ``reason``).

    Blank lines (player and season both NULL) are dropped silently and every
    NaN becomes NULL.  Repeats and older versions are kept: merging versions
    is the upsert's job.
    """
    lines = nan_to_null(raw).filter(F.col("player").isNotNull() | F.col("season").isNotNull())
    checked = lines.withColumn("reason", season_line_problem(lines))
    clean = checked.filter(F.col("reason").isNull()).drop("reason")
    return clean, checked.filter(F.col("reason").isNotNull())


def ingest_season_lines(spark: SparkSession, source: str, out_root: str, fmt: str = "parquet") -> DataFrame:
    """Load a season-line delivery, quarantine invalid lines and publish the clean table."""
    clean, bad = clean_season_lines(read_source(spark, source, "season_lines", fmt))
    publish(bad, out_root, "season_lines_quarantine")
    publish(clean, out_root, "season_lines")
    return read_published(spark, out_root, "season_lines")


def ingest_player_bios(spark: SparkSession, source: str, out_root: str, fmt: str = "parquet") -> DataFrame:
    """Load biographies, collapse exact repeats and quarantine year_start > year_end.

    Rows sharing a name but differing anywhere are different players (or
    versions) and all stay.
    """
    raw = read_source(spark, source, "player_bios", fmt).distinct()
    reversed_span = F.coalesce(F.col("year_start") > F.col("year_end"), F.lit(False))
    checked = raw.withColumn("reason", F.when(reversed_span, F.lit("year_start after year_end")))
    publish(checked.filter(F.col("reason").isNotNull()), out_root, "player_bios_quarantine")
    publish(checked.filter(F.col("reason").isNull()).drop("reason"), out_root, "player_bios")
    return read_published(spark, out_root, "player_bios")


def ingest_player_places(spark: SparkSession, source: str, out_root: str, fmt: str = "parquet") -> DataFrame:
    """Load the birthplace file unchanged and publish it as a table."""
    publish(read_source(spark, source, "player_places", fmt), out_root, "player_places")
    return read_published(spark, out_root, "player_places")


def ingest_agent_responses(spark: SparkSession, source: str, out_root: str, fmt: str = "parquet") -> DataFrame:
    """Load recorded responses, collapse re-logged copies and publish the table."""
    raw = read_source(spark, source, "agent_responses", fmt)
    publish(raw.dropDuplicates(["response_id"]), out_root, "agent_responses")
    return read_published(spark, out_root, "agent_responses")


def ingest_chat_turns(spark: SparkSession, source: str, out_root: str, fmt: str = "parquet") -> DataFrame:
    """Load chat logs, keep one row per (conv_id, turn) and publish the log.

    Files cover ranges of (conv_id, turn) and are sorted inside, so a lookup
    of one conversation skips all others by the files' statistics, and a very
    long conversation spreads over several files.
    """
    turns = read_source(spark, source, "chat_turns", fmt).dropDuplicates(["conv_id", "turn"])
    publish(turns.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn"), out_root, "chat_turns")
    return read_published(spark, out_root, "chat_turns")


def read_test_cases_json(spark: SparkSession, path: str) -> DataFrame:
    """Read test cases from JSON array files, numbering them in file order.

    Columns: seq, case_name, query, success_criteria, n_criteria.  A JSON
    array is one record per file, so each file is read by one task; ``seq``
    follows the files in path order and the cases in array order.
    """
    raw = spark.read.schema(TEST_CASES).option("multiLine", True).json(path)
    tagged = raw.withColumns({"_file": F.input_file_name(), "_pos": F.monotonically_increasing_id()})
    seq = F.row_number().over(W.orderBy("_file", "_pos")) - 1
    return tagged.select(
        seq.cast("bigint").alias("seq"),
        "case_name",
        "query",
        "success_criteria",
        F.size("success_criteria").cast("int").alias("_n"),
    ).select(
        "seq", "case_name", "query", "success_criteria",
        F.when(F.col("success_criteria").isNotNull(), F.col("_n")).alias("n_criteria"),
    )


def ingest_test_cases(spark: SparkSession, json_path: str, out_root: str) -> DataFrame:
    """Read test cases from a JSON array and publish them with their criterion counts."""
    publish(read_test_cases_json(spark, json_path), out_root, "test_cases")
    return read_published(spark, out_root, "test_cases")
