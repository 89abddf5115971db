"""The four named report templates of the assistant's SQL tool.

A caller names a template and passes parameters; values are bound as
literals in column expressions (never pasted into SQL text) and the sort
column is checked against the columns the template exposes, so an unknown
or injected column raises ``ValueError`` instead of running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from boxscore.operators.reports import (
    career_summary_search,
    efficiency_leaders,
    position_leaders,
    season_log_search,
)


def _career_stats(current: DataFrame, bios: DataFrame, player_name: str) -> DataFrame:
    return career_summary_search(current, bios, player_name)


def _season_progression(current: DataFrame, bios: DataFrame, player_name: str) -> DataFrame:
    return season_log_search(current, bios, player_name)


def _position_leaders(
    current: DataFrame, bios: DataFrame, position: str, season: int, stat_category: str, limit: int
) -> DataFrame:
    return position_leaders(current, bios, position, int(season), stat_category, int(limit))


def _efficiency_metrics(
    current: DataFrame,
    bios: DataFrame,
    season: int,
    position: str,
    min_games: int,
    sort_by: str,
    limit: int,
) -> DataFrame:
    return efficiency_leaders(current, bios, int(season), position, int(min_games), sort_by, int(limit))


TEMPLATES: dict[str, Callable[..., DataFrame]] = {
    "career_stats": _career_stats,
    "season_progression": _season_progression,
    "position_leaders": _position_leaders,
    "efficiency_metrics": _efficiency_metrics,
}


def run_template(current: DataFrame, bios: DataFrame, name: str, **params) -> DataFrame:
    """Run report template ``name`` with keyword parameters.

    ``career_stats(player_name)``, ``season_progression(player_name)``,
    ``position_leaders(position, season, stat_category, limit)`` and
    ``efficiency_metrics(season, position, min_games, sort_by, limit)``.
    """
    if name not in TEMPLATES:
        raise ValueError(f"unknown template {name!r}; expected one of {sorted(TEMPLATES)}")
    return TEMPLATES[name](current, bios, **params)
