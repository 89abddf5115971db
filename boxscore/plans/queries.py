"""Named queries: each binds the operators to a folder of Parquet tables.

Every function takes ``(spark, folder)`` -- ``folder`` holds
``season_lines.parquet``, ``player_bios.parquet`` and the other source
tables -- and returns a lazy DataFrame over the whole tables.  Parameters the
reports need (a season, a position, a name fragment) are fixed here to the
questions the assistant is most often asked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.operators import archetypes, careers, cohorts, conversations, evaluation, league, mentions, preview, quality, reports
from boxscore.plans import jobs, lookups, templates
from boxscore.sources import ingest
from boxscore.sources.storage import new_folder, publish, read_published, work_dir
from boxscore.sources.tables import (
    current_lines,
    read_table,
    requested_names,
    resolved_lines,
    table_path,
)

SEARCH_FRAGMENT = "Mc"  # name fragment of the search reports


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return current_lines(read_table(spark, folder, "season_lines"))


def _bios(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "player_bios")


def _resolved(spark: SparkSession, folder: str) -> DataFrame:
    return resolved_lines(_current(spark, folder))


# --- careers --------------------------------------------------------------


def career_features_all(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded career means and season counts of every player."""
    return careers.career_features(_current(spark, folder))


def career_stats_all(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded career averages of every name with a bio or lines."""
    cur, bios = _current(spark, folder), _bios(spark, folder)
    return careers.career_stats(cur, requested_names(bios, cur), restrict=False)


def player_profiles_all(spark: SparkSession, folder: str) -> DataFrame:
    """Profile sentence of every name with a bio or lines."""
    cur, bios = _current(spark, folder), _bios(spark, folder)
    return careers.player_profile(bios, requested_names(bios, cur))


def season_progressions_all(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered season lines of every name with a bio or lines."""
    cur, bios = _current(spark, folder), _bios(spark, folder)
    return careers.season_progression(cur, requested_names(bios, cur))


def consecutive_player_comparisons(spark: SparkSession, folder: str) -> DataFrame:
    """Each player compared with the next player name in binary order."""
    cur, bios = _current(spark, folder), _bios(spark, folder)
    work_dir(spark)  # registers a checkpoint folder where none is set
    features = careers.career_features(cur).checkpoint()
    return careers.compare_players(features, bios, careers.consecutive_pairs(features, "player"))


# --- cohorts ---------------------------------------------------------------


def position_baselines_all(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort means of every listed position."""
    return cohorts.position_baselines(_current(spark, folder), _bios(spark, folder))


def player_strengths_all(spark: SparkSession, folder: str) -> DataFrame:
    """Strengths and weaknesses of every name with a bio or lines."""
    cur, bios = _current(spark, folder), _bios(spark, folder)
    return cohorts.player_strengths(cur, bios, requested_names(bios, cur))


def similar_players_all(spark: SparkSession, folder: str) -> DataFrame:
    """Five most similar players of every player with lines."""
    return cohorts.similar_players(_current(spark, folder), _bios(spark, folder), k=5)


def similar_contemporaries_all(spark: SparkSession, folder: str) -> DataFrame:
    """Five most similar players of every player with lines, among those active at the same time."""
    return cohorts.similar_players(_current(spark, folder), _bios(spark, folder), k=5, same_time=True)


def player_archetypes_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every player's playing style, one of eight."""
    return archetypes.player_archetypes(_current(spark, folder))


def similar_players_fast(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate five most similar players of every player with lines."""
    return cohorts.similar_players_approx(_current(spark, folder), _bios(spark, folder), k=5)


def similar_to_top_scorer(spark: SparkSession, folder: str) -> DataFrame:
    """Three players most similar to the one with the most points in a line of the latest season."""
    cur, bios = _current(spark, folder), _bios(spark, folder)
    top = cur.orderBy(F.desc_nulls_last("season"), F.desc_nulls_last("pts"), "row_id").limit(1)
    found = cohorts.similar_to(cur, bios, top.select(F.col("player").alias("name")), k=3)
    return found.filter(F.col("rank").isNotNull()).select("rank", "player", "similarity_score", "ppg", "rpg", "apg")


def compare_with_most_similar(spark: SparkSession, folder: str) -> DataFrame:
    """Every player compared with its single most similar player."""
    cur, bios = _current(spark, folder), _bios(spark, folder)
    work_dir(spark)  # registers a checkpoint folder where none is set
    features = careers.career_features(cur).checkpoint()
    nearest = cohorts.similar_players_exact(cur, bios, k=1, features=features).select(
        F.col("target").alias("player1"), F.col("player").alias("player2")
    )
    return careers.compare_players(features, bios, nearest)


def strength_label_counts_all(spark: SparkSession, folder: str) -> DataFrame:
    """Players per position carrying each strength and weakness label."""
    return cohorts.strength_label_counts(player_strengths_all(spark, folder))


def player_report_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Profile, career averages and strength labels of every name in one row."""
    cur, bios = _current(spark, folder), _bios(spark, folder)
    names = requested_names(bios, cur)
    prof = careers.player_profile(bios, names).select(
        "name", "profile", F.col("error").alias("profile_error")
    )
    stats = careers.career_stats(cur, names, restrict=False).select(
        F.col("player").alias("name"), "seasons", "ppg", "rpg", "apg", F.col("error").alias("stats_error")
    )
    st = cohorts.player_strengths(cur, bios, names).select(
        F.col("player").alias("name"), "position", "strengths", "weaknesses",
        F.col("error").alias("strengths_error"),
    )
    return prof.join(stats, "name", "full").join(st, "name", "full")


# --- reports ---------------------------------------------------------------


def top_scorers_2015(spark: SparkSession, folder: str) -> DataFrame:
    """Top 5 scorers of the 2015 season among players with a listed position."""
    return reports.position_leaders(_current(spark, folder), _bios(spark, folder), "", 2015, "pts", 5)


def guard_scoring_leaders_2010(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 guard lines of 2010 by points."""
    return reports.position_leaders(_current(spark, folder), _bios(spark, folder), "G", 2010, "pts", 10)


def win_share_leaders_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 lines by win shares of every season."""
    return reports.position_leaders(_current(spark, folder), _bios(spark, folder), "", None, "ws", 3)


def center_efficiency_leaders_2010(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 center lines of 2010 by efficiency rating, 20+ games."""
    return reports.efficiency_leaders(_current(spark, folder), _bios(spark, folder), 2010, "C", 20, "per", 10)


def forward_bpm_leaders_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Top 5 forward lines by box plus/minus of every season, 40+ games."""
    return reports.efficiency_leaders(_current(spark, folder), _bios(spark, folder), None, "F", 40, "bpm", 5)


def career_summary_search_mc(spark: SparkSession, folder: str) -> DataFrame:
    """Career summaries of every bio whose name contains the search fragment."""
    return reports.career_summary_search(_current(spark, folder), _bios(spark, folder), SEARCH_FRAGMENT)


def season_log_search_mc(spark: SparkSession, folder: str) -> DataFrame:
    """Season lines of every bio whose name contains the search fragment."""
    return reports.season_log_search(_current(spark, folder), _bios(spark, folder), SEARCH_FRAGMENT)


def template_position_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """The position-leaders template run as the SQL tool would: top 10 forwards of 2012 by rebounds."""
    return templates.run_template(
        _current(spark, folder), _bios(spark, folder), "position_leaders",
        position="F", season=2012, stat_category="TRB", limit=10,
    )


def tool_call_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Answers to a batch of tool calls: every name gets the five single-player
    tools, and consecutive names are compared.

    All analyses read the same current lines, so these are found once and written."""
    root, bios = new_folder(spark, "answers"), _bios(spark, folder)
    publish(_current(spark, folder).select(*lookups.LINE_COLUMNS), root, "lines")
    cur = read_published(spark, root, "lines")
    features = careers.career_features(cur).checkpoint()
    names = requested_names(bios, cur)
    singles = names.select(
        F.explode(F.array(*[F.lit(f) for f in lookups.FUNCTIONS if f != "compare_players"])).alias("function"),
        F.col("name").alias("player1"),
        F.lit(None).cast("string").alias("player2"),
    )
    pairs = careers.consecutive_pairs(names, "name").select(
        F.lit("compare_players").alias("function"), "player1", "player2"
    )
    return lookups.answer_calls(cur, bios, singles.unionByName(pairs), features=features, restrict=False)


# --- league ----------------------------------------------------------------


def traded_player_seasons_all(spark: SparkSession, folder: str) -> DataFrame:
    """Traded player seasons with their teams and a games check."""
    return league.traded_player_seasons(_current(spark, folder))


def team_roster_changes_all(spark: SparkSession, folder: str) -> DataFrame:
    """Players joining, leaving and staying on each team between consecutive seasons."""
    return league.team_roster_changes(_current(spark, folder))


def resolved_player_seasons_all(spark: SparkSession, folder: str) -> DataFrame:
    """One line per player and season."""
    return _resolved(spark, folder)


def team_season_totals_all(spark: SparkSession, folder: str) -> DataFrame:
    """Roster size and box-score totals per team and season."""
    return league.team_season_totals(_current(spark, folder))


def league_season_averages_all(spark: SparkSession, folder: str) -> DataFrame:
    """League-wide context per season."""
    return league.league_season_averages(_resolved(spark, folder))


def player_vs_league_all(spark: SparkSession, folder: str) -> DataFrame:
    """Each player season against the season's league mean."""
    return league.player_vs_league(_resolved(spark, folder))


def era_position_averages_all(spark: SparkSession, folder: str) -> DataFrame:
    """Mean season stats per decade and position."""
    return league.era_position_averages(_current(spark, folder), _bios(spark, folder))


def season_deltas_all(spark: SparkSession, folder: str) -> DataFrame:
    """Season-over-season changes for every player."""
    return league.season_deltas(_resolved(spark, folder))


def career_peaks_all(spark: SparkSession, folder: str) -> DataFrame:
    """Best seasons of every player."""
    return league.career_peaks(_resolved(spark, folder))


def career_totals_all(spark: SparkSession, folder: str) -> DataFrame:
    """Career totals and span of every player."""
    return league.career_totals(_resolved(spark, folder))


def season_leaders_by_stat_all(spark: SparkSession, folder: str) -> DataFrame:
    """Leading line of every season for each headline stat."""
    return league.season_leaders_by_stat(_resolved(spark, folder))


def league_points_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate points quantiles per season."""
    return league.league_stat_quantiles_approx(_resolved(spark, folder))


def distinct_players_per_season(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct players and teams per season."""
    return league.distinct_players_per_season_approx(_current(spark, folder))


# --- data quality ------------------------------------------------------------


def namesakes(spark: SparkSession, folder: str) -> DataFrame:
    """Names with several distinct biographies."""
    return quality.namesake_report(_bios(spark, folder))


def orphan_names_all(spark: SparkSession, folder: str) -> DataFrame:
    """Names with lines but no bio, and bios without lines."""
    return quality.orphan_names(_current(spark, folder), _bios(spark, folder))


def bio_span_violations_all(spark: SparkSession, folder: str) -> DataFrame:
    """Lines outside every career span of the name's biographies."""
    return quality.bio_span_violations(_current(spark, folder), _bios(spark, folder))


def tot_row_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Season total lines that differ from the sum of their team lines."""
    return quality.tot_row_consistency(_current(spark, folder))


def position_counts_all(spark: SparkSession, folder: str) -> DataFrame:
    """Biographies and names per position value."""
    return quality.position_counts(_bios(spark, folder))


def name_variants_all(spark: SparkSession, folder: str) -> DataFrame:
    """Names that differ only in case, spaces or a trailing star."""
    return quality.name_variants(
        _bios(spark, folder), read_table(spark, folder, "season_lines"), read_table(spark, folder, "player_places")
    )


def players_by_birthplace_all(spark: SparkSession, folder: str) -> DataFrame:
    """Players and birth years per birthplace."""
    return quality.players_by_birthplace(read_table(spark, folder, "player_places"))


# --- evaluation --------------------------------------------------------------


def _cases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "test_cases")


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "agent_responses")


def eval_criteria_all(spark: SparkSession, folder: str) -> DataFrame:
    """Criterion flags of every recorded response."""
    return evaluation.eval_criteria(_cases(spark, folder), _responses(spark, folder))


def eval_case_scores_all(spark: SparkSession, folder: str) -> DataFrame:
    """Success rate and latency of every recorded response."""
    return evaluation.eval_case_scores(_cases(spark, folder), _responses(spark, folder))


def eval_summary_all(spark: SparkSession, folder: str) -> DataFrame:
    """Overall success rate and latency of all recorded responses."""
    return evaluation.eval_summary(eval_case_scores_all(spark, folder))


def eval_run_comparison_all(spark: SparkSession, folder: str) -> DataFrame:
    """Per-case rate changes between consecutive runs."""
    return evaluation.eval_run_comparison(_cases(spark, folder), _responses(spark, folder))


def eval_version_summary_all(spark: SparkSession, folder: str) -> DataFrame:
    """Success rate and latency per assistant version."""
    return evaluation.eval_version_summary(_cases(spark, folder), _responses(spark, folder))


def criterion_hit_rates_all(spark: SparkSession, folder: str) -> DataFrame:
    """How often each criterion text is met."""
    return evaluation.criterion_hit_rates(_cases(spark, folder), _responses(spark, folder))


def response_timeouts_all(spark: SparkSession, folder: str) -> DataFrame:
    """Responses over the time limit or without an answer."""
    return evaluation.response_timeouts(_responses(spark, folder))


# --- conversations -----------------------------------------------------------


def _turns(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "chat_turns")


def conversation_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Last ten exchanges of every conversation."""
    return conversations.conversation_window(_turns(spark, folder))


def chat_history_buffers(spark: SparkSession, folder: str) -> DataFrame:
    """Memory list of every conversation."""
    return conversations.chat_history_buffer(_turns(spark, folder))


def conversation_exchange_pairs_all(spark: SparkSession, folder: str) -> DataFrame:
    """Question and answer pairs of every conversation."""
    return conversations.conversation_exchange_pairs(_turns(spark, folder))


def conversation_stats_all(spark: SparkSession, folder: str) -> DataFrame:
    """Size, duration and role mix of every conversation."""
    return conversations.conversation_stats(_turns(spark, folder))


def chat_turns_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Chat log with retries collapsed and roles normalised, published as a table."""
    return jobs.publish_clean_turns(_turns(spark, folder), new_folder(spark, "chat-turns-clean"))


def player_mentions_in_chat(spark: SparkSession, folder: str) -> DataFrame:
    """How many user messages, conversations and users ask about each player."""
    players = read_table(spark, folder, "season_lines").select(F.col("player").alias("name"))
    names = _bios(spark, folder).select("name").unionByName(players).distinct()
    return mentions.mention_counts(mentions.player_mentions(_turns(spark, folder), names))


# --- previews ----------------------------------------------------------------


def season_lines_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Five repeatable current season lines."""
    return preview.table_preview(_current(spark, folder), "row_id")


SOURCE_TABLES = ["player_bios", "season_lines", "player_places", "test_cases", "agent_responses", "chat_turns"]


def schema_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Schema and repeatable samples of the six source tables, published with its time."""
    tables = {t: read_table(spark, folder, t) for t in SOURCE_TABLES}
    return jobs.snapshot_schemas(tables, new_folder(spark, "schema-snapshot"))


# --- batch jobs ----------------------------------------------------------------


def ingest_season_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the season-line delivery of ``folder`` into a fresh table folder."""
    return ingest.ingest_season_lines(spark, table_path(folder, "season_lines"), new_folder(spark, "ingest"))


def ingest_player_bios_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the biographies of ``folder`` into a fresh table folder."""
    return ingest.ingest_player_bios(spark, table_path(folder, "player_bios"), new_folder(spark, "ingest"))


def ingest_player_places_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the birthplace file of ``folder`` into a fresh table folder."""
    return ingest.ingest_player_places(spark, table_path(folder, "player_places"), new_folder(spark, "ingest"))


def ingest_agent_responses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the recorded responses of ``folder`` into a fresh table folder."""
    return ingest.ingest_agent_responses(spark, table_path(folder, "agent_responses"), new_folder(spark, "ingest"))


def ingest_chat_turns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the chat log of ``folder`` into a fresh, bucketed table folder."""
    return ingest.ingest_chat_turns(spark, table_path(folder, "chat_turns"), new_folder(spark, "ingest"))


def season_lines_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every season-line delivery of ``folder`` into a fresh current table."""
    return jobs.upsert_season_lines(
        read_table(spark, folder, "season_lines"), new_folder(spark, "season-lines-current")
    )


def careers_by_biography_job(spark: SparkSession, folder: str) -> DataFrame:
    """Career means of every biography, with the lines that fit none or several in a side table."""
    return jobs.careers_by_biography(read_table(spark, folder, "season_lines"), _bios(spark, folder), new_folder(spark, "biographies"))


def nightly_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nightly player refresh over ``folder`` into a fresh output folder."""
    return jobs.nightly_player_refresh(
        read_table(spark, folder, "season_lines"), _bios(spark, folder), new_folder(spark, "nightly")
    )
