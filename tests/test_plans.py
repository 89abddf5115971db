"""Plan shape of the batch queries: no nested loops or Cartesian products,
no row-at-a-time Python, and scans read only the columns a query needs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from boxscore.operators import careers
from boxscore.operators.conversations import chat_turns_dedupe
from boxscore.plans import queries as q
from boxscore.sources.tables import current_lines, read_table
from tests.conftest import data_dir


def clean_turns(spark, folder):
    """The plan behind the published chat log."""
    return chat_turns_dedupe(read_table(spark, folder, "chat_turns"))


BATCH = [
    q.top_scorers_2015, q.player_profiles_all, q.career_stats_all, q.season_progressions_all,
    q.consecutive_player_comparisons, q.position_baselines_all, q.player_strengths_all,
    q.similar_players_all, q.similar_players_fast, q.compare_with_most_similar, q.player_report_cards,
    q.guard_scoring_leaders_2010, q.win_share_leaders_by_season, q.center_efficiency_leaders_2010,
    q.forward_bpm_leaders_by_season, q.career_summary_search_mc, q.season_log_search_mc,
    q.traded_player_seasons_all, q.resolved_player_seasons_all, q.team_season_totals_all, q.team_roster_changes_all,
    q.league_season_averages_all, q.player_vs_league_all, q.era_position_averages_all,
    q.season_deltas_all, q.career_peaks_all, q.career_totals_all, q.season_leaders_by_stat_all,
    q.league_points_quantiles, q.distinct_players_per_season, q.namesakes, q.orphan_names_all,
    q.bio_span_violations_all, q.tot_row_mismatches, q.position_counts_all, q.name_variants_all,
    q.players_by_birthplace_all, q.eval_criteria_all, q.eval_case_scores_all, q.eval_summary_all,
    q.eval_run_comparison_all, q.eval_version_summary_all, q.criterion_hit_rates_all,
    q.response_timeouts_all, q.conversation_windows, q.chat_history_buffers,
    q.conversation_exchange_pairs_all, q.conversation_stats_all, clean_turns,
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize("query", BATCH, ids=lambda f: f.__name__)
def test_plan_has_no_nested_loops_or_python(spark, query):
    plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{query.__name__} plans {op}"


def test_top_scorers_scan_reads_only_needed_columns(spark):
    df = q.top_scorers_2015(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    lines_scan = [ln for ln in plan.splitlines() if "season_lines" in ln and "ReadSchema" in ln]
    assert lines_scan
    for col in ["ws_per_48", "obpm", "minutes", "fg3_pct"]:
        assert all(f"{col}:" not in ln for ln in lines_scan)


def test_name_search_pushes_the_fragment_to_the_scan(spark):
    df = q.season_log_search_mc(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(name,Mc)" in plan


def test_career_means_shuffle_lines_only_by_row_id_and_player(spark):
    """A distinct count of the seasons would shuffle nearly every line a third time."""
    for query in (q.career_features_all, lambda s, f: careers.career_features(current_lines(read_table(s, f, "season_lines")), F.min("season"))):
        plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning(") == 2


@pytest.mark.parametrize("query", [q.compare_with_most_similar, q.tool_call_answers], ids=lambda f: f.__name__)
def test_source_lines_are_read_before_the_analyses_that_share_them(spark, query):
    plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "season_lines.parquet" not in plan
