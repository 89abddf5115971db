"""Batch jobs: upsert laws, ingestion quarantines, publication and refresh."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from boxscore.plans import jobs
from boxscore.sources import ingest
from boxscore.sources.storage import latest_version, publish, read_published
from boxscore.sources.tables import current_lines, latest_per_row_id, read_table, table_path
from tests.conftest import data_dir
from tests.helpers import assert_same_rows


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_in_any_batches_and_order_gives_the_current_table(spark):
    lines = read_table(spark, data_dir("odd"), "season_lines")
    want = latest_per_row_id(lines)
    parts = lines.randomSplit([1.0, 1.0, 1.0], seed=3)
    root = tempfile.mkdtemp(prefix="upsert-")
    for part in reversed(parts):
        jobs.upsert_season_lines(part, f"{root}/a")
    for part in parts:
        jobs.upsert_season_lines(part, f"{root}/b")
    jobs.upsert_season_lines(lines, f"{root}/b")  # a rerun of everything changes nothing
    a = jobs.read_current_table(spark, f"{root}/a").select(*want.columns)
    b = jobs.read_current_table(spark, f"{root}/b").select(*want.columns)
    expected = [tuple(r) for r in want.collect()]
    assert_same_rows(a.collect(), expected, want.columns)
    assert_same_rows(b.collect(), expected, want.columns)


def test_older_version_never_overwrites_newer(spark):
    lines = read_table(spark, data_dir("odd"), "season_lines")
    newest = latest_per_row_id(lines)
    older = lines.join(newest.select("row_id", F.col("ingested_at").alias("_new")), "row_id").filter(
        F.col("ingested_at") < F.col("_new")
    ).drop("_new")
    root = tempfile.mkdtemp(prefix="upsert-")
    jobs.upsert_season_lines(newest, f"{root}/t")
    jobs.upsert_season_lines(older, f"{root}/t")
    got = jobs.read_current_table(spark, f"{root}/t").select(*newest.columns)
    assert_same_rows(got.collect(), [tuple(r) for r in newest.collect()], newest.columns)


def test_compacted_lines_are_the_current_lines_and_take_more(spark):
    lines = read_table(spark, data_dir("odd"), "season_lines")
    root = tempfile.mkdtemp(prefix="compact-")
    half = lines.filter("row_id % 2 = 0")
    jobs.upsert_season_lines(half, f"{root}/t")
    jobs.upsert_season_lines(half, f"{root}/t")
    folder = jobs.compact_season_lines(spark, f"{root}/t", f"{root}/compact")
    assert spark.read.parquet(folder).count() == half.select("row_id").distinct().count()
    got = jobs.upsert_season_lines(lines, folder)
    want = latest_per_row_id(lines)
    assert_same_rows(got.collect(), [tuple(r) for r in want.collect()], want.columns)


def test_ingest_season_lines_quarantines_and_keeps_versions(spark):
    folder = data_dir("odd")
    root = tempfile.mkdtemp(prefix="ingest-")
    clean = ingest.ingest_season_lines(spark, table_path(folder, "season_lines"), root)
    bad = read_published(spark, root, "season_lines_quarantine")
    raw = read_table(spark, folder, "season_lines")
    blank = raw.filter(F.col("player").isNull() & F.col("season").isNull()).count()
    assert clean.count() + bad.count() + blank == raw.count()
    assert bad.filter(F.col("reason").isNull()).count() == 0
    for c in ["fg_pct", "fg3_pct", "ft_pct", "ts_pct"]:
        assert clean.filter(F.isnan(c) | (F.col(c) < 0) | (F.col(c) > 1)).count() == 0
    assert clean.filter(F.trim("player") == "").count() == 0
    assert clean.columns == raw.columns


def test_ingest_player_bios_collapses_exact_repeats_only(spark):
    folder = data_dir("odd")
    root = tempfile.mkdtemp(prefix="ingest-")
    bios = ingest.ingest_player_bios(spark, table_path(folder, "player_bios"), root)
    raw = read_table(spark, folder, "player_bios").distinct()
    bad = read_published(spark, root, "player_bios_quarantine")
    assert bios.count() + bad.count() == raw.count()
    assert bios.count() == bios.distinct().count()
    assert bad.filter(F.col("year_start") <= F.col("year_end")).count() == 0


def test_ingest_chat_turns_is_one_row_per_turn(spark):
    folder = data_dir("odd")
    root = tempfile.mkdtemp(prefix="ingest-")
    turns = ingest.ingest_chat_turns(spark, table_path(folder, "chat_turns"), root)
    raw = read_table(spark, folder, "chat_turns")
    assert turns.count() == raw.select("conv_id", "turn").distinct().count()
    assert _rows(turns) == _rows(raw.dropDuplicates(["conv_id", "turn"]))


def test_publish_switches_versions_whole(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    first = publish(spark.range(3), root, "t")
    assert latest_version(spark, root, "t") == first
    second = publish(spark.range(5), root, "t")
    assert latest_version(spark, root, "t") == second
    assert read_published(spark, root, "t").count() == 5


def test_nightly_refresh_publishes_three_tables(spark):
    folder = data_dir("odd")
    root = tempfile.mkdtemp(prefix="nightly-")
    lines = read_table(spark, folder, "season_lines")
    bios = read_table(spark, folder, "player_bios")
    feats = jobs.nightly_player_refresh(lines, bios, root)
    for name in ["career_features", "position_baselines", "player_strengths"]:
        assert latest_version(spark, root, name) is not None
    assert feats.count() == read_published(spark, root, "career_features").count()
    assert feats.columns == ["player", "pts", "trb", "ast", "stl", "blk", "ts_pct", "per", "ws", "seasons"]


def test_every_line_belongs_to_one_biography_or_to_the_side_table(spark):
    lines, bios = (read_table(spark, data_dir("odd"), t) for t in ("season_lines", "player_bios"))
    root = tempfile.mkdtemp(prefix="biographies-")
    careers = jobs.careers_by_biography(lines, bios, root)
    aside = read_published(spark, root, "unassigned_season_lines")
    current = current_lines(lines).filter("season is not null")
    assert careers.agg(F.sum("lines")).first()[0] + aside.count() == current.count()
    assert {r.reason for r in aside.select("reason").distinct().collect()} <= {"no biography fits", "several biographies fit"}
    assert careers.count() == bios.distinct().count()
