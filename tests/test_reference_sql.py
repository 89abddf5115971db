"""Every named query with a DuckDB statement returns the same rows as it.

Runs at sf0.01 and on the odd-rows copy (NULLs, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from boxscore.plans import queries as q
from boxscore.plans.reference_sql import REFERENCE_SQL
from boxscore.streaming import runs as s
from tests.conftest import data_dir, duck_for
from tests.helpers import assert_same_rows

QUERIES = {
    "player_similarity_by_era": q.similar_contemporaries_all,
    "chat_player_mentions": q.player_mentions_in_chat,
    "careers_by_biography": q.careers_by_biography_job,
    "top_scorers_season": q.top_scorers_2015,
    "player_profile": q.player_profiles_all,
    "career_stats": q.career_stats_all,
    "career_features": q.career_features_all,
    "season_progression": q.season_progressions_all,
    "position_baselines": q.position_baselines_all,
    "player_strengths": q.player_strengths_all,
    "strength_label_counts": q.strength_label_counts_all,
    "similar_players": q.similar_players_all,
    "compare_players": q.consecutive_player_comparisons,
    "compare_with_most_similar": q.compare_with_most_similar,
    "career_summary_search": q.career_summary_search_mc,
    "season_log_search": q.season_log_search_mc,
    "position_leaders": q.guard_scoring_leaders_2010,
    "position_leaders_all_seasons": q.win_share_leaders_by_season,
    "efficiency_leaders": q.center_efficiency_leaders_2010,
    "efficiency_leaders_all_seasons": q.forward_bpm_leaders_by_season,
    "traded_player_seasons": q.traded_player_seasons_all,
    "resolved_player_seasons": q.resolved_player_seasons_all,
    "team_season_totals": q.team_season_totals_all,
    "league_season_averages": q.league_season_averages_all,
    "player_vs_league": q.player_vs_league_all,
    "era_position_averages": q.era_position_averages_all,
    "season_deltas": q.season_deltas_all,
    "career_peaks": q.career_peaks_all,
    "career_totals": q.career_totals_all,
    "season_leaders_by_stat": q.season_leaders_by_stat_all,
    "season_leaders_stream": s.season_leaders_stream_run,
    "namesake_report": q.namesakes,
    "orphan_names": q.orphan_names_all,
    "bio_span_violations": q.bio_span_violations_all,
    "tot_row_consistency": q.tot_row_mismatches,
    "position_counts": q.position_counts_all,
    "name_variants": q.name_variants_all,
    "players_by_birthplace": q.players_by_birthplace_all,
    "eval_criteria": q.eval_criteria_all,
    "eval_case_scores": q.eval_case_scores_all,
    "eval_summary": q.eval_summary_all,
    "eval_version_summary": q.eval_version_summary_all,
    "eval_run_comparison": q.eval_run_comparison_all,
    "criterion_hit_rates": q.criterion_hit_rates_all,
    "response_timeouts": q.response_timeouts_all,
    "conversation_window": q.conversation_windows,
    "conversation_exchange_pairs": q.conversation_exchange_pairs_all,
    "conversation_stats": q.conversation_stats_all,
    "chat_turns_dedupe": q.chat_turns_clean,
}


_R1 = 0.1
ROUNDED = {
    "career_stats": {c: _R1 for c in ["ppg", "rpg", "apg", "fg_pct", "fg3_pct", "ft_pct", "win_shares"]},
    "season_progression": {c: _R1 for c in ["ppg", "rpg", "apg", "spg", "bpg", "fg_pct", "fg3_pct", "ft_pct", "per", "win_shares"]},
    "player_strengths": {
        f"{m}_{k}": _R1 for m in ["ppg", "rpg", "apg", "per"] for k in ["player", "position_avg", "pct_difference"]
    },
    "similar_players": {"similarity_score": 0.01, "ppg": _R1, "rpg": _R1, "apg": _R1},
    "player_similarity_by_era": {"similarity_score": 0.01, "ppg": _R1, "rpg": _R1, "apg": _R1},
    "compare_players": {"value1": _R1, "value2": _R1, "difference": _R1},
    "compare_with_most_similar": {"value1": _R1, "value2": _R1, "difference": _R1},
}


def test_every_statement_has_a_query():
    assert set(REFERENCE_SQL) == set(QUERIES)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    result = QUERIES[name](spark, folder)
    con = duck_for(folder)
    expected = con.execute(REFERENCE_SQL[name])
    duck_columns = [d[0] for d in expected.description]
    assert duck_columns == result.columns
    assert_same_rows(result.collect(), expected.fetchall(), result.columns, ROUNDED.get(name))
