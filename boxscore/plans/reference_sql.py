"""DuckDB statements that state what the named queries return.

Each statement reads the source tables registered as views under their own
names (``season_lines``, ``player_bios``, ...) and recomputes a query's
result the plain way -- windows and joins over whole tables, no pruning --
so tests can compare the Spark plans with it row for row.  Rounding uses
the same exact-double, ties-to-even recipe as
:mod:`boxscore.functions.rounding`.
"""

from __future__ import annotations

from boxscore.sources.schemas import SEASON_DOUBLES


def _r(expr: str, places: int) -> str:
    """Python-style rounding of a double expression, as DuckDB SQL."""
    m = f"{float(10**places)!r}"
    x = f"CAST(({expr}) AS DOUBLE)"
    y = f"({x} * {m})"
    big = f"({x} * 134217729.0)"
    hi = f"({big} - ({big} - {x}))"
    err = f"(({hi} * {m} - {y}) + ({x} - {hi}) * {m})"
    fl = f"floor({y})"
    half = f"({y} - {fl} = 0.5)"
    n = (
        f"CASE WHEN {half} AND {err} > 0 THEN {fl} + 1.0 "
        f"WHEN {half} AND {err} < 0 THEN {fl} ELSE round_even({y}, 0) END"
    )
    return f"(({n}) / {m} + 0.0)"


def r1(expr: str) -> str:
    return _r(expr, 1)


def r2(expr: str) -> str:
    return _r(expr, 2)


_CLEAN = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in SEASON_DOUBLES)

# Current lines: latest version per row_id, NaN as NULL, no NULL player.
CURRENT_LINES_CTE = f"""
latest AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY ingested_at DESC) AS _rn
    FROM season_lines) WHERE _rn = 1
),
cur AS (
  SELECT row_id, season, player, pos, age, team, games, minutes, {_CLEAN}, ingested_at
  FROM latest WHERE player IS NOT NULL
)"""

# Resolved lines: TOT lines plus lines of player seasons without one.
RESOLVED_LINES_CTE = f"""{CURRENT_LINES_CTE},
res AS (
  SELECT * FROM cur c
  WHERE c.team = 'TOT'
     OR NOT EXISTS (SELECT 1 FROM cur t WHERE t.team = 'TOT'
                    AND t.player IS NOT DISTINCT FROM c.player
                    AND t.season IS NOT DISTINCT FROM c.season)
)"""

# First biography per name, NULLs last in each ordering field.
FIRST_BIO_CTE = """
first_bio AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY name
      ORDER BY year_start ASC NULLS LAST, year_end ASC NULLS LAST, position ASC NULLS LAST,
               height ASC NULLS LAST, weight ASC NULLS LAST, college ASC NULLS LAST,
               birth_date ASC NULLS LAST) AS _rn
    FROM player_bios) WHERE _rn = 1
)"""

NAMES_CTE = """
names AS (
  SELECT name FROM player_bios UNION SELECT player FROM cur
)"""

FEATURES_CTE = """
feat AS (
  SELECT player, avg(pts) AS pts, avg(trb) AS trb, avg(ast) AS ast, avg(stl) AS stl,
         avg(blk) AS blk, avg(ts_pct) AS ts_pct, avg(per) AS per, avg(ws) AS ws,
         count(DISTINCT season) AS seasons
  FROM cur GROUP BY player
)"""

TOP_SCORERS_2015_SQL = f"""
WITH {CURRENT_LINES_CTE},
cand AS (
  SELECT c.* FROM cur c JOIN player_bios b ON b.name = c.player
  WHERE c.season = 2015 AND b.position IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY pts DESC NULLS LAST, player, team, row_id) AS INTEGER) AS rank,
       player, season, pts, trb, ast, ws
FROM cand ORDER BY pts DESC NULLS LAST, player, team, row_id LIMIT 5
"""


def _leaders_sql(position: str, season: int | None, stat: str, limit: int) -> str:
    season_filter = f"AND c.season = {season}" if season is not None else "AND c.season IS NOT NULL"
    order = f"{stat} DESC NULLS LAST, player, team, row_id"
    if season is None:
        return f"""
WITH {CURRENT_LINES_CTE},
cand AS (
  SELECT c.* FROM cur c JOIN player_bios b ON b.name = c.player
  WHERE contains(b.position, '{position}') {season_filter}
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY season ORDER BY {order}) AS rank FROM cand)
SELECT season, CAST(rank AS INTEGER) AS rank, player, pts, trb, ast, ws FROM ranked WHERE rank <= {limit}
"""
    return f"""
WITH {CURRENT_LINES_CTE},
cand AS (
  SELECT c.* FROM cur c JOIN player_bios b ON b.name = c.player
  WHERE contains(b.position, '{position}') {season_filter}
),
ranked AS (SELECT *, row_number() OVER (ORDER BY {order}) AS rank FROM cand)
SELECT CAST(rank AS INTEGER) AS rank, player, season, pts, trb, ast, ws FROM ranked WHERE rank <= {limit}
"""


def _efficiency_sql(season: int | None, position: str, min_games: int, stat: str, limit: int) -> str:
    season_filter = f"AND c.season = {season}" if season is not None else "AND c.season IS NOT NULL"
    order = f"{stat} DESC NULLS LAST, player, team, row_id, position ASC NULLS LAST"
    partition = "PARTITION BY season" if season is None else ""
    lead = "season, CAST(rank AS INTEGER) AS rank, player, position" if season is None else (
        "CAST(rank AS INTEGER) AS rank, player, position, season"
    )
    return f"""
WITH {CURRENT_LINES_CTE},
cand AS (
  SELECT c.*, b.position AS position, c.ws / 48.0 AS ws_div_48
  FROM cur c JOIN player_bios b ON b.name = c.player
  WHERE contains(b.position, '{position}') AND c.games >= {min_games} {season_filter}
),
ranked AS (SELECT *, row_number() OVER ({partition} ORDER BY {order}) AS rank FROM cand)
SELECT {lead}, pts, ts_pct, per, ws, ws_div_48, obpm, dbpm, bpm, vorp
FROM ranked WHERE rank <= {limit}
"""


POSITION_LEADERS_G_2010_PTS_SQL = _leaders_sql("G", 2010, "pts", 10)
POSITION_LEADERS_ALL_SEASONS_WS_SQL = _leaders_sql("", None, "ws", 3)
EFFICIENCY_LEADERS_C_2010_PER_SQL = _efficiency_sql(2010, "C", 20, "per", 10)
EFFICIENCY_LEADERS_ALL_SEASONS_F_BPM_SQL = _efficiency_sql(None, "F", 40, "bpm", 5)

PLAYER_PROFILE_SQL = f"""
WITH {CURRENT_LINES_CTE}, {NAMES_CTE.strip()}, {FIRST_BIO_CTE.strip()}
SELECT n.name,
  CASE WHEN b.name IS NOT NULL THEN
    n.name || ' played from ' || coalesce(CAST(b.year_start AS VARCHAR), 'None') || ' to ' ||
    coalesce(CAST(b.year_end AS VARCHAR), 'None') || ', stood ' || coalesce(b.height, 'None') ||
    ', weighed ' || coalesce(CAST(b.weight AS VARCHAR), 'None') || ' lbs, and went to ' ||
    coalesce(b.college, 'None') || '.' END AS profile,
  CASE WHEN b.name IS NULL THEN 'No profile found for ' || n.name || '.' END AS error
FROM names n LEFT JOIN first_bio b ON b.name = n.name
"""

CAREER_STATS_SQL = f"""
WITH {CURRENT_LINES_CTE}, {NAMES_CTE.strip()},
agg AS (
  SELECT player, count(DISTINCT season) AS seasons, avg(pts) AS pts, avg(trb) AS trb, avg(ast) AS ast,
         avg(fg_pct) AS fg_pct, avg(fg3_pct) AS fg3_pct, avg(ft_pct) AS ft_pct, avg(ws) AS ws
  FROM cur GROUP BY player
)
SELECT n.name AS player, CAST(a.seasons AS BIGINT) AS seasons,
  {r1('a.pts')} AS ppg, {r1('a.trb')} AS rpg, {r1('a.ast')} AS apg,
  {r1('a.fg_pct * 100')} AS fg_pct, {r1('a.fg3_pct * 100')} AS fg3_pct,
  {r1('a.ft_pct * 100')} AS ft_pct, {r1('a.ws')} AS win_shares,
  CASE WHEN a.player IS NULL THEN 'No stats found for ' || n.name || '.' END AS error
FROM names n LEFT JOIN agg a ON a.player = n.name
"""

CAREER_FEATURES_SQL = f"""
WITH {CURRENT_LINES_CTE}, {FEATURES_CTE.strip()}
SELECT player, pts, trb, ast, stl, blk, ts_pct, per, ws, CAST(seasons AS BIGINT) AS seasons FROM feat
"""

SEASON_PROGRESSION_SQL = f"""
WITH {CURRENT_LINES_CTE}, {NAMES_CTE.strip()},
num AS (
  SELECT *, row_number() OVER (PARTITION BY player
           ORDER BY season ASC NULLS FIRST, team ASC NULLS FIRST, row_id ASC NULLS FIRST) AS seq
  FROM cur
)
SELECT n.name AS player, CAST(l.seq AS INTEGER) AS seq, l.season, l.team, l.games,
  {r1('l.pts')} AS ppg, {r1('l.trb')} AS rpg, {r1('l.ast')} AS apg, {r1('l.stl')} AS spg,
  {r1('l.blk')} AS bpg, {r1('l.fg_pct * 100')} AS fg_pct, {r1('l.fg3_pct * 100')} AS fg3_pct,
  {r1('l.ft_pct * 100')} AS ft_pct, {r1('l.per')} AS per, {r1('l.ws')} AS win_shares,
  CASE WHEN l.player IS NULL THEN 'No season stats found for ' || n.name || '.' END AS error
FROM names n LEFT JOIN num l ON l.player = n.name
"""

POSITION_BASELINES_CTE = """
positions AS (SELECT DISTINCT position FROM player_bios WHERE position IS NOT NULL),
pairs AS (SELECT DISTINCT name, position FROM player_bios WHERE position IS NOT NULL),
members AS (
  SELECT p.position AS cohort, m.name, m.position
  FROM positions p JOIN pairs m ON contains(m.position, p.position)
),
base AS (
  SELECT m.cohort AS position, avg(c.pts) AS avg_pts, avg(c.trb) AS avg_trb, avg(c.ast) AS avg_ast,
         avg(c.stl) AS avg_stl, avg(c.blk) AS avg_blk, avg(c.ts_pct) AS avg_ts_pct, avg(c.per) AS avg_per
  FROM members m JOIN cur c ON c.player = m.name
  GROUP BY m.cohort
)"""

POSITION_BASELINES_SQL = f"""
WITH {CURRENT_LINES_CTE}, {POSITION_BASELINES_CTE.strip()}
SELECT * FROM base
"""


def _pct(p: str, b: str) -> str:
    return f"(CASE WHEN {b} <> 0 THEN ({p} / {b} - 1.0) * 100.0 END)"


_STRENGTH_CATS = [
    ("scoring", "pts_pct"),
    ("rebounding", "trb_pct"),
    ("playmaking", "ast_pct"),
    ("defense", "defense_pct"),
    ("efficiency", "ts_pct_pct"),
    ("overall impact", "per_pct"),
]


def _labels(sign: int) -> str:
    items = ", ".join(f"CASE WHEN {c} * {sign} > 15 THEN '{n}' END" for n, c in _STRENGTH_CATS)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


PLAYER_STRENGTHS_BODY = f"""
scored AS (
  SELECT n.name AS player, fb.name AS bio_name, fb.position, f.player AS stats_player,
         f.pts, f.trb, f.ast, f.per, b.avg_pts, b.avg_trb, b.avg_ast, b.avg_per,
         {_pct('f.pts', 'b.avg_pts')} AS pts_pct, {_pct('f.trb', 'b.avg_trb')} AS trb_pct,
         {_pct('f.ast', 'b.avg_ast')} AS ast_pct, {_pct('f.stl', 'b.avg_stl')} AS stl_pct,
         {_pct('f.blk', 'b.avg_blk')} AS blk_pct, {_pct('f.ts_pct', 'b.avg_ts_pct')} AS ts_pct_pct,
         {_pct('f.per', 'b.avg_per')} AS per_pct
  FROM names n LEFT JOIN first_bio fb ON fb.name = n.name
  LEFT JOIN feat f ON f.player = n.name
  LEFT JOIN base b ON b.position = fb.position
),
labelled AS (
  SELECT *, (stl_pct + blk_pct) / 2 AS defense_pct,
         bio_name IS NOT NULL AND position IS NOT NULL AND stats_player IS NOT NULL AS ok
  FROM scored
),
strengths AS (
SELECT player,
  CASE WHEN ok THEN position END AS position,
  CASE WHEN ok THEN {_labels(1)} END AS strengths,
  CASE WHEN ok THEN {_labels(-1)} END AS weaknesses,
  CASE WHEN ok THEN {r1('pts')} END AS ppg_player,
  CASE WHEN ok THEN {r1('avg_pts')} END AS ppg_position_avg,
  CASE WHEN ok THEN {r1('pts_pct')} END AS ppg_pct_difference,
  CASE WHEN ok THEN {r1('trb')} END AS rpg_player,
  CASE WHEN ok THEN {r1('avg_trb')} END AS rpg_position_avg,
  CASE WHEN ok THEN {r1('trb_pct')} END AS rpg_pct_difference,
  CASE WHEN ok THEN {r1('ast')} END AS apg_player,
  CASE WHEN ok THEN {r1('avg_ast')} END AS apg_position_avg,
  CASE WHEN ok THEN {r1('ast_pct')} END AS apg_pct_difference,
  CASE WHEN ok THEN {r1('per')} END AS per_player,
  CASE WHEN ok THEN {r1('avg_per')} END AS per_position_avg,
  CASE WHEN ok THEN {r1('per_pct')} END AS per_pct_difference,
  CASE WHEN bio_name IS NULL OR position IS NULL THEN 'No position data found for ' || player || '.'
       WHEN stats_player IS NULL THEN 'No stats found for ' || player || '.' END AS error
FROM labelled
)"""

PLAYER_STRENGTHS_SQL = f"""
WITH {CURRENT_LINES_CTE}, {NAMES_CTE.strip()}, {FIRST_BIO_CTE.strip()}, {FEATURES_CTE.strip()},
{POSITION_BASELINES_CTE.strip()}, {PLAYER_STRENGTHS_BODY.strip()}
SELECT * FROM strengths
"""

STRENGTH_LABEL_COUNTS_SQL = f"""
WITH {CURRENT_LINES_CTE}, {NAMES_CTE.strip()}, {FIRST_BIO_CTE.strip()}, {FEATURES_CTE.strip()},
{POSITION_BASELINES_CTE.strip()}, {PLAYER_STRENGTHS_BODY.strip()},
labels AS (
  SELECT position, 'strength' AS kind, unnest(strengths) AS label FROM strengths WHERE error IS NULL
  UNION ALL
  SELECT position, 'weakness' AS kind, unnest(weaknesses) AS label FROM strengths WHERE error IS NULL
)
SELECT position, kind, label, count(*) AS players FROM labels GROUP BY ALL
"""

_SCORE = (
    "pow(c.pts - t.pts, 2) + pow(c.trb - t.trb, 2) * 1.5 + pow(c.ast - t.ast, 2) * 1.5 + "
    "pow(c.stl - t.stl, 2) * 2 + pow(c.blk - t.blk, 2) * 2 + pow((c.ts_pct - t.ts_pct) * 100, 2) * 0.5 + "
    "pow(c.per - t.per, 2) * 3"
)


def _similar_ranked(together: str = "") -> str:
    """Candidates of every target by score; ``together`` joins more tables to keep fewer of them."""
    return f"""
complete AS (
  SELECT * FROM feat WHERE pts IS NOT NULL AND trb IS NOT NULL AND ast IS NOT NULL AND stl IS NOT NULL
    AND blk IS NOT NULL AND ts_pct IS NOT NULL AND per IS NOT NULL
),
cands AS (
  SELECT * FROM complete f WHERE seasons >= 3 AND EXISTS (SELECT 1 FROM player_bios b WHERE b.name = f.player)
),
targets AS (
  SELECT f.*, fb.name IS NOT NULL AS has_bio, fb.position AS tpos
  FROM complete f LEFT JOIN first_bio fb ON fb.name = f.player
),
cand_pairs AS (
  SELECT t.player AS target, c.player, {_SCORE} AS similarity_score, c.pts, c.trb, c.ast
  FROM targets t JOIN cands c ON c.player <> t.player {together}
  WHERE NOT t.has_bio OR (t.tpos IS NOT NULL AND EXISTS (
      SELECT 1 FROM player_bios b WHERE b.name = c.player AND contains(b.position, t.tpos)))
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY target ORDER BY similarity_score, player) AS rank FROM cand_pairs
)"""


SIMILAR_RANKED_CTE = _similar_ranked()

_SIMILAR_ROWS = f"""
SELECT target, CAST(rank AS INTEGER) AS rank, player, {r2('similarity_score')} AS similarity_score,
       {r1('pts')} AS ppg, {r1('trb')} AS rpg, {r1('ast')} AS apg, CAST(NULL AS VARCHAR) AS error
FROM ranked WHERE rank <= 5
UNION ALL
SELECT player AS target, NULL, NULL, NULL, NULL, NULL, NULL, 'Incomplete stats for ' || player || '.'
FROM feat WHERE pts IS NULL OR trb IS NULL OR ast IS NULL OR stl IS NULL OR blk IS NULL
  OR ts_pct IS NULL OR per IS NULL
"""

SIMILAR_PLAYERS_SQL = f"""
WITH {CURRENT_LINES_CTE}, {FIRST_BIO_CTE.strip()}, {FEATURES_CTE.strip()}, {SIMILAR_RANKED_CTE.strip()}
{_SIMILAR_ROWS}"""

_OVERLAPPING_CAREERS = """JOIN spans ts ON ts.player = t.player
  JOIN spans cs ON cs.player = c.player AND cs.first <= ts.last AND ts.first <= cs.last"""

SIMILAR_CONTEMPORARIES_SQL = f"""
WITH {CURRENT_LINES_CTE}, {FIRST_BIO_CTE.strip()}, {FEATURES_CTE.strip()},
spans AS (SELECT player, min(season) AS first, max(season) AS last FROM cur GROUP BY player),
{_similar_ranked(_OVERLAPPING_CAREERS).strip()}
{_SIMILAR_ROWS}"""


def _compare_sql(pairs_cte: str) -> str:
    metrics = [
        ("ppg", "pts", 1), ("rpg", "trb", 1), ("apg", "ast", 1), ("spg", "stl", 1), ("bpg", "blk", 1),
        ("ts_pct", "ts_pct", 100), ("per", "per", 1), ("win_shares", "ws", 1),
    ]
    parts = []
    for metric, f, scale in metrics:
        parts.append(
            f"SELECT player1, position1, player2, position2, '{metric}' AS metric, "
            f"{r1(f'a.{f} * {scale}')} AS value1, {r1(f'b.{f} * {scale}')} AS value2, "
            f"{r1(f'(a.{f} - b.{f}) * {scale}')} AS difference FROM j"
        )
    parts.append(
        "SELECT player1, position1, player2, position2, 'seasons_played', CAST(a.seasons AS DOUBLE), "
        "CAST(b.seasons AS DOUBLE), CAST(a.seasons - b.seasons AS DOUBLE) FROM j"
    )
    union = "\nUNION ALL\n".join(p.replace("a.", "a_").replace("b.", "b_") for p in parts)
    feats = ", ".join(f"a.{c} AS a_{c}, b.{c} AS b_{c}" for c in ["pts", "trb", "ast", "stl", "blk", "ts_pct", "per", "ws", "seasons"])
    return f"""
WITH {CURRENT_LINES_CTE}, {FIRST_BIO_CTE.strip()}, {FEATURES_CTE.strip()}, {pairs_cte.strip()},
j AS (
  SELECT p.player1, CASE WHEN b1.name IS NULL THEN 'Unknown' ELSE b1.position END AS position1,
         p.player2, CASE WHEN b2.name IS NULL THEN 'Unknown' ELSE b2.position END AS position2, {feats}
  FROM pairs p JOIN feat a ON a.player = p.player1 JOIN feat b ON b.player = p.player2
  LEFT JOIN first_bio b1 ON b1.name = p.player1 LEFT JOIN first_bio b2 ON b2.name = p.player2
)
{union}
"""


COMPARE_CONSECUTIVE_PLAYERS_SQL = _compare_sql(
    """
pairs AS (
  SELECT player AS player1, lead(player) OVER (ORDER BY player) AS player2
  FROM (SELECT DISTINCT player FROM cur) QUALIFY player2 IS NOT NULL
)"""
)

COMPARE_WITH_MOST_SIMILAR_SQL = _compare_sql(
    f"""{SIMILAR_RANKED_CTE.strip()},
pairs AS (SELECT target AS player1, player AS player2 FROM ranked WHERE rank = 1)"""
)

CAREER_SUMMARY_SEARCH_MC_SQL = f"""
WITH {CURRENT_LINES_CTE}
SELECT b.name, b.position, b.height, b.weight, b.college,
       avg(c.pts) AS avg_points, avg(c.trb) AS avg_rebounds, avg(c.ast) AS avg_assists,
       avg(c.stl) AS avg_steals, avg(c.blk) AS avg_blocks, avg(c.ts_pct) AS avg_ts_pct,
       count(DISTINCT c.season) AS seasons_played
FROM player_bios b JOIN cur c ON c.player = b.name
WHERE contains(b.name, 'Mc')
GROUP BY b.name, b.position, b.height, b.weight, b.college
"""

SEASON_LOG_SEARCH_MC_SQL = f"""
WITH {CURRENT_LINES_CTE}
SELECT c.player, c.season, c.team, c.games, c.pts, c.trb, c.ast, c.stl, c.blk, c.fg_pct, c.fg3_pct,
       c.ft_pct, c.per, c.ws, c.vorp
FROM cur c JOIN player_bios b ON b.name = c.player
WHERE contains(b.name, 'Mc')
"""

TRADED_PLAYER_SEASONS_SQL = f"""
WITH {CURRENT_LINES_CTE}
SELECT player, season,
  coalesce(list_sort(list(DISTINCT team) FILTER (WHERE team <> 'TOT')), []) AS teams,
  CAST(count(DISTINCT team) FILTER (WHERE team <> 'TOT') AS INTEGER) AS n_teams,
  CAST(sum(games) FILTER (WHERE team = 'TOT') AS BIGINT) AS tot_games,
  CAST(sum(games) FILTER (WHERE team IS DISTINCT FROM 'TOT') AS BIGINT) AS team_games,
  sum(games) FILTER (WHERE team = 'TOT') = sum(games) FILTER (WHERE team IS DISTINCT FROM 'TOT') AS games_match
FROM cur GROUP BY player, season
HAVING count(*) FILTER (WHERE team = 'TOT') > 0
"""

RESOLVED_PLAYER_SEASONS_SQL = f"""
WITH {RESOLVED_LINES_CTE}
SELECT * FROM res
"""

TEAM_SEASON_TOTALS_SQL = f"""
WITH {CURRENT_LINES_CTE}
SELECT team, season, count(DISTINCT player) AS players, CAST(sum(games) AS BIGINT) AS games,
       sum(pts) AS pts, sum(trb) AS trb, sum(ast) AS ast, sum(stl) AS stl, sum(blk) AS blk, sum(ws) AS ws
FROM cur WHERE team IS NOT NULL AND team <> 'TOT'
GROUP BY team, season
"""

LEAGUE_SEASON_AVERAGES_SQL = f"""
WITH {RESOLVED_LINES_CTE}
SELECT season, count(DISTINCT player) AS players,
  CASE WHEN sum(games) FILTER (WHERE pts IS NOT NULL AND games IS NOT NULL) <> 0 THEN
    sum(pts) FILTER (WHERE pts IS NOT NULL AND games IS NOT NULL)
    / sum(games) FILTER (WHERE pts IS NOT NULL AND games IS NOT NULL) END AS pts_per_game,
  avg(pts) AS avg_pts, avg(trb) AS avg_trb, avg(ast) AS avg_ast, avg(ts_pct) AS avg_ts_pct,
  avg(per) AS avg_per, avg(ws) AS avg_ws
FROM res WHERE season IS NOT NULL GROUP BY season
"""

PLAYER_VS_LEAGUE_SQL = f"""
WITH {RESOLVED_LINES_CTE},
m AS (SELECT season, avg(pts) AS mp, avg(per) AS me, avg(ts_pct) AS mt FROM res
      WHERE season IS NOT NULL GROUP BY season)
SELECT r.row_id, r.player, r.season,
  {_pct('r.pts', 'm.mp')} AS pts_vs_league, {_pct('r.per', 'm.me')} AS per_vs_league,
  {_pct('r.ts_pct', 'm.mt')} AS ts_pct_vs_league
FROM res r JOIN m ON m.season = r.season
"""

ERA_POSITION_AVERAGES_SQL = f"""
WITH {CURRENT_LINES_CTE}, {FIRST_BIO_CTE.strip()}
SELECT CAST(c.season - c.season % 10 AS INTEGER) AS decade, b.position, count(DISTINCT c.player) AS players,
       avg(c.pts) AS avg_pts, avg(c.trb) AS avg_trb, avg(c.ast) AS avg_ast, avg(c.stl) AS avg_stl,
       avg(c.blk) AS avg_blk, avg(c.ts_pct) AS avg_ts_pct, avg(c.per) AS avg_per
FROM cur c JOIN first_bio b ON b.name = c.player
WHERE c.season IS NOT NULL
GROUP BY 1, 2
"""

SEASON_DELTAS_SQL = f"""
WITH {RESOLVED_LINES_CTE}
SELECT row_id, player, season,
  lag(season) OVER w AS prev_season,
  pts - lag(pts) OVER w AS pts_change, per - lag(per) OVER w AS per_change, ws - lag(ws) OVER w AS ws_change
FROM res WHERE season IS NOT NULL
WINDOW w AS (PARTITION BY player ORDER BY season, row_id)
"""

CAREER_PEAKS_SQL = f"""
WITH {RESOLVED_LINES_CTE},
r AS (SELECT * FROM res WHERE season IS NOT NULL)
SELECT player,
  max(pts) AS best_pts, min(season) FILTER (WHERE pts = mx_pts) AS best_pts_season,
  max(per) AS best_per, min(season) FILTER (WHERE per = mx_per) AS best_per_season,
  max(ws) AS best_ws, min(season) FILTER (WHERE ws = mx_ws) AS best_ws_season
FROM (SELECT *, max(pts) OVER (PARTITION BY player) AS mx_pts, max(per) OVER (PARTITION BY player) AS mx_per,
             max(ws) OVER (PARTITION BY player) AS mx_ws FROM r)
GROUP BY player
"""

CAREER_TOTALS_SQL = f"""
WITH {RESOLVED_LINES_CTE}
SELECT player, count(DISTINCT season) AS seasons, min(season) AS first_season, max(season) AS last_season,
       CAST(sum(games) AS BIGINT) AS games, sum(pts) AS pts, sum(trb) AS trb, sum(ast) AS ast,
       sum(stl) AS stl, sum(blk) AS blk, sum(ws) AS ws
FROM res GROUP BY player
"""

SEASON_LEADERS_BY_STAT_SQL = f"""
WITH {RESOLVED_LINES_CTE},
long AS (
  UNPIVOT (SELECT season, player, team, row_id, pts, trb, ast, stl, blk, per, ws FROM res
           WHERE season IS NOT NULL)
  ON pts, trb, ast, stl, blk, per, ws INTO NAME stat VALUE value
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY season, stat ORDER BY value DESC, player, row_id) AS rn
  FROM long WHERE value IS NOT NULL
)
SELECT season, stat, player, team, value, row_id FROM ranked WHERE rn = 1
"""

SEASON_LEADERS_STREAM_SQL = f"""
WITH {CURRENT_LINES_CTE},
placed AS (
  SELECT cur.*, p.position FROM cur
  JOIN player_bios b ON b.name = cur.player
  JOIN (VALUES ('G'), ('F'), ('C')) p(position) ON contains(b.position, p.position)
  WHERE cur.season IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY season, position ORDER BY pts DESC NULLS LAST, player, team NULLS FIRST, row_id) AS rank
  FROM placed
)
SELECT season, position, CAST(rank AS INTEGER) AS rank, player, team, pts, trb, ast, ws FROM ranked WHERE rank <= 10
"""

NAMESAKE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM player_bios)
SELECT name, count(*) AS bios,
       coalesce(list_sort(list(DISTINCT position) FILTER (WHERE position IS NOT NULL)), []) AS positions,
       min(year_start) AS first_start, max(year_end) AS last_end
FROM d GROUP BY name HAVING count(*) >= 2
"""

ORPHAN_NAMES_SQL = f"""
WITH {CURRENT_LINES_CTE}
SELECT player AS name, 'stats_only' AS kind, count(*) AS lines FROM cur
WHERE player NOT IN (SELECT name FROM player_bios) GROUP BY player
UNION ALL
SELECT DISTINCT name, 'bio_only', CAST(0 AS BIGINT) FROM player_bios
WHERE name NOT IN (SELECT player FROM cur)
"""

BIO_SPAN_VIOLATIONS_SQL = f"""
WITH {CURRENT_LINES_CTE},
spans AS (SELECT * FROM player_bios WHERE year_start IS NOT NULL AND year_end IS NOT NULL),
bounds AS (SELECT name, min(year_start) AS min_start, max(year_end) AS max_end FROM spans GROUP BY name)
SELECT c.row_id, c.player, c.season, b.min_start, b.max_end
FROM cur c JOIN bounds b ON b.name = c.player
WHERE c.season IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM spans s WHERE s.name = c.player AND c.season BETWEEN s.year_start AND s.year_end)
"""

TOT_ROW_CONSISTENCY_SQL = f"""
WITH {CURRENT_LINES_CTE},
g AS (
  SELECT player, season,
    count(*) FILTER (WHERE team = 'TOT') AS tots,
    count(*) FILTER (WHERE team IS DISTINCT FROM 'TOT') AS others,
    {", ".join(f"max(CAST({c} AS DOUBLE)) FILTER (WHERE team = 'TOT') AS t_{c}, sum(CAST({c} AS DOUBLE)) FILTER (WHERE team IS DISTINCT FROM 'TOT') AS s_{c}" for c in ["games", "minutes", "pts", "trb", "ast", "stl", "blk"])}
  FROM cur GROUP BY player, season
),
checked AS (SELECT * FROM g WHERE tots = 1 AND others >= 1)
{" UNION ALL ".join(f"SELECT player, season, '{c}' AS field, t_{c} AS tot_value, s_{c} AS team_sum FROM checked WHERE t_{c} IS DISTINCT FROM s_{c}" for c in ["games", "minutes", "pts", "trb", "ast", "stl", "blk"])}
UNION ALL
SELECT player, season, 'tot_lines', CAST(tots AS DOUBLE), CAST(NULL AS DOUBLE) FROM g WHERE tots > 1
"""

POSITION_COUNTS_SQL = """
SELECT position, count(*) AS bios, count(DISTINCT name) AS names
FROM (SELECT DISTINCT * FROM player_bios) GROUP BY position
"""

PLAYERS_BY_BIRTHPLACE_SQL = """
SELECT birth_state, birth_city, count(*) AS players, min(born) AS first_born, max(born) AS last_born
FROM player_places GROUP BY birth_state, birth_city
"""

SCORED_PAIRS_CTE = """
resp AS (SELECT DISTINCT ON (response_id) * FROM agent_responses),
cases AS (SELECT DISTINCT case_name, query, success_criteria FROM test_cases),
pairs AS (
  SELECT r.*, c.query, c.success_criteria,
    CAST(len(c.success_criteria) AS INTEGER) AS n_criteria,
    CAST(CASE WHEN c.success_criteria IS NOT NULL THEN len(list_filter(c.success_criteria,
      lambda x: coalesce(contains(lower(r.response), lower(x)), false))) END AS INTEGER) AS n_met
  FROM resp r JOIN cases c ON c.case_name = r.case_name
),
scored AS (
  SELECT *, CASE WHEN n_criteria > 0 THEN n_met / n_criteria END AS success_rate FROM pairs
)"""

EVAL_CASE_SCORES_SQL = f"""
WITH {SCORED_PAIRS_CTE.strip()}
SELECT response_id, run_id, case_name, query, response, n_criteria, n_met, success_rate, response_time
FROM scored
"""

EVAL_CRITERIA_SQL = f"""
WITH {SCORED_PAIRS_CTE.strip()},
ex AS (SELECT response_id, case_name, query, response,
              unnest(range(len(success_criteria))) AS idx, unnest(success_criteria) AS criterion
       FROM scored WHERE len(success_criteria) > 0)
SELECT response_id, case_name, query, CAST(idx AS INTEGER) AS idx, criterion,
       coalesce(contains(lower(response), lower(criterion)), false) AS met
FROM ex
"""

EVAL_SUMMARY_SQL = f"""
WITH {SCORED_PAIRS_CTE.strip()}
SELECT count(*) AS results, avg(success_rate) AS overall_success_rate,
       avg(response_time) AS average_response_time FROM scored
"""

EVAL_VERSION_SUMMARY_SQL = f"""
WITH {SCORED_PAIRS_CTE.strip()}
SELECT agent_version, count(DISTINCT run_id) AS runs, count(*) AS results,
       avg(success_rate) AS overall_success_rate, avg(response_time) AS average_response_time
FROM scored GROUP BY agent_version
"""

EVAL_RUN_COMPARISON_SQL = f"""
WITH {SCORED_PAIRS_CTE.strip()},
rates AS (SELECT run_id, case_name, avg(success_rate) AS rate FROM scored GROUP BY run_id, case_name
          HAVING avg(success_rate) IS NOT NULL),
runs AS (SELECT run_id, lag(run_id) OVER (ORDER BY start, run_id) AS prev_run_id
         FROM (SELECT run_id, min(started_at) AS start FROM resp GROUP BY run_id))
SELECT a.run_id, r.prev_run_id, a.case_name, p.rate AS prev_rate, a.rate, a.rate - p.rate AS change
FROM rates a JOIN runs r ON r.run_id = a.run_id
JOIN rates p ON p.run_id = r.prev_run_id AND p.case_name = a.case_name
"""

CRITERION_HIT_RATES_SQL = f"""
WITH {SCORED_PAIRS_CTE.strip()},
ex AS (SELECT response, unnest(success_criteria) AS criterion FROM scored WHERE len(success_criteria) > 0)
SELECT criterion, count(*) AS uses,
       CAST(sum(CASE WHEN coalesce(contains(lower(response), lower(criterion)), false) THEN 1 ELSE 0 END) AS BIGINT) AS met,
       sum(CASE WHEN coalesce(contains(lower(response), lower(criterion)), false) THEN 1 ELSE 0 END) / count(*) AS hit_rate
FROM ex GROUP BY criterion
"""

RESPONSE_TIMEOUTS_SQL = """
WITH resp AS (SELECT DISTINCT ON (response_id) * FROM agent_responses)
SELECT response_id, run_id, case_name, response_time,
  CASE WHEN response_time > 300 THEN 'timeout' ELSE 'no_response' END AS reason
FROM resp WHERE response_time > 300 OR response IS NULL OR response_time IS NULL
"""

DIALOGUE_CTE = """
turns AS (SELECT DISTINCT ON (conv_id, turn) * REPLACE (lower(trim(role)) AS role) FROM chat_turns),
dia AS (SELECT * FROM turns WHERE role IN ('user', 'assistant'))"""

CONVERSATION_WINDOW_SQL = f"""
WITH {DIALOGUE_CTE.strip()},
num AS (SELECT *, sum(CASE WHEN role = 'user' THEN 1 ELSE 0 END) OVER (PARTITION BY conv_id ORDER BY turn
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS exchange FROM dia),
mx AS (SELECT *, max(exchange) OVER (PARTITION BY conv_id) AS last FROM num WHERE exchange > 0)
SELECT conv_id, turn, role, text, CAST(exchange AS BIGINT) AS exchange FROM mx WHERE exchange > last - 10
"""

CONVERSATION_EXCHANGE_PAIRS_SQL = f"""
WITH {DIALOGUE_CTE.strip()},
nx AS (SELECT *, lead(turn) OVER w AS n_turn, lead(role) OVER w AS n_role, lead(text) OVER w AS n_text,
              lead(sent_at) OVER w AS n_sent
       FROM dia WINDOW w AS (PARTITION BY conv_id ORDER BY turn))
SELECT conv_id, turn AS user_turn, n_turn AS assistant_turn, text AS question, n_text AS answer,
       (epoch_us(n_sent) - epoch_us(sent_at)) / 1000000.0 AS seconds
FROM nx WHERE role = 'user' AND n_role = 'assistant'
"""

CONVERSATION_STATS_SQL = f"""
WITH {DIALOGUE_CTE.strip()}
SELECT conv_id, min(user_id) AS user_id, count(*) AS turns,
  count(*) FILTER (WHERE role = 'user') AS user_turns,
  count(*) FILTER (WHERE role = 'assistant') AS assistant_turns,
  count(*) FILTER (WHERE role = 'system') AS system_turns,
  min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
  CAST(coalesce(sum(length(text)), 0) AS BIGINT) AS chars
FROM turns GROUP BY conv_id
"""

CHAT_TURNS_DEDUPE_SQL = f"""
WITH {DIALOGUE_CTE.strip()}
SELECT conv_id, turn, role, text, user_id, sent_at, logged_at FROM turns
"""

NAME_VARIANTS_SQL = """
WITH names AS (
  SELECT name AS v FROM player_bios UNION SELECT player FROM season_lines UNION SELECT player FROM player_places
),
norm AS (
  SELECT v, lower(regexp_replace(regexp_replace(regexp_replace(v, '^\\s+|\\s+$', '', 'g'), '\\*+$', ''),
         '^\\s+|\\s+$', '', 'g')) AS normalized FROM names WHERE v IS NOT NULL
)
SELECT normalized, list_sort(list(v)) AS variants, CAST(count(*) AS INTEGER) AS n
FROM norm GROUP BY normalized HAVING count(*) >= 2
"""



def _bare(name: str) -> str:
    """A name without surrounding white space and trailing stars."""
    return f"regexp_replace(regexp_replace(regexp_replace({name}, '^\\s+|\\s+$', '', 'g'), '\\*+$', ''), '^\\s+|\\s+$', '', 'g')"


PLAYER_MENTIONS_SQL = f"""
WITH names AS (
  SELECT DISTINCT lower({_bare('v')}) AS player
  FROM (SELECT name AS v FROM player_bios UNION SELECT player FROM season_lines)
),
messages AS (
  SELECT DISTINCT conv_id, turn, user_id, lower(text) AS text FROM chat_turns
  WHERE lower(trim(role)) = 'user' AND text IS NOT NULL
),
holding AS MATERIALIZED (SELECT * FROM names JOIN messages ON contains(text, player) WHERE player <> '')
SELECT player, count(*) AS messages, count(DISTINCT conv_id) AS conversations, count(DISTINCT user_id) AS users
FROM holding WHERE regexp_matches(text, '(^|[^\\p{{L}}\\p{{N}}])' || regexp_escape(player) || '($|[^\\p{{L}}\\p{{N}}])')
GROUP BY player
"""

CAREERS_BY_BIOGRAPHY_SQL = f"""
WITH {CURRENT_LINES_CTE},
bios AS (SELECT row_number() OVER () AS id, {_bare('name')} AS bare, b.* FROM (SELECT DISTINCT * FROM player_bios) b),
fits AS (
  SELECT c.row_id, min(b.id) AS id FROM cur c JOIN bios b ON b.bare = {_bare('c.player')}
    AND c.season >= coalesce(b.year_start, c.season) AND c.season <= coalesce(b.year_end, c.season)
  GROUP BY c.row_id HAVING count(*) = 1
),
own AS (SELECT f.id, c.* FROM fits f JOIN cur c USING (row_id))
SELECT b.name, b.year_start, b.year_end, b.position, b.height, b.weight, b.college, b.birth_date,
       count(o.row_id) AS lines, count(DISTINCT o.season) AS seasons,
       avg(o.pts) AS ppg, avg(o.trb) AS rpg, avg(o.ast) AS apg, avg(o.per) AS per, avg(o.ws) AS win_shares
FROM bios b LEFT JOIN own o USING (id)
GROUP BY b.id, b.name, b.year_start, b.year_end, b.position, b.height, b.weight, b.college, b.birth_date
"""

REFERENCE_SQL: dict[str, str] = {
    "player_similarity_by_era": SIMILAR_CONTEMPORARIES_SQL,
    "chat_player_mentions": PLAYER_MENTIONS_SQL,
    "careers_by_biography": CAREERS_BY_BIOGRAPHY_SQL,
    "top_scorers_season": TOP_SCORERS_2015_SQL,
    "player_profile": PLAYER_PROFILE_SQL,
    "career_stats": CAREER_STATS_SQL,
    "career_features": CAREER_FEATURES_SQL,
    "season_progression": SEASON_PROGRESSION_SQL,
    "position_baselines": POSITION_BASELINES_SQL,
    "player_strengths": PLAYER_STRENGTHS_SQL,
    "strength_label_counts": STRENGTH_LABEL_COUNTS_SQL,
    "similar_players": SIMILAR_PLAYERS_SQL,
    "compare_players": COMPARE_CONSECUTIVE_PLAYERS_SQL,
    "compare_with_most_similar": COMPARE_WITH_MOST_SIMILAR_SQL,
    "career_summary_search": CAREER_SUMMARY_SEARCH_MC_SQL,
    "season_log_search": SEASON_LOG_SEARCH_MC_SQL,
    "position_leaders": POSITION_LEADERS_G_2010_PTS_SQL,
    "position_leaders_all_seasons": POSITION_LEADERS_ALL_SEASONS_WS_SQL,
    "efficiency_leaders": EFFICIENCY_LEADERS_C_2010_PER_SQL,
    "efficiency_leaders_all_seasons": EFFICIENCY_LEADERS_ALL_SEASONS_F_BPM_SQL,
    "traded_player_seasons": TRADED_PLAYER_SEASONS_SQL,
    "resolved_player_seasons": RESOLVED_PLAYER_SEASONS_SQL,
    "team_season_totals": TEAM_SEASON_TOTALS_SQL,
    "league_season_averages": LEAGUE_SEASON_AVERAGES_SQL,
    "player_vs_league": PLAYER_VS_LEAGUE_SQL,
    "era_position_averages": ERA_POSITION_AVERAGES_SQL,
    "season_deltas": SEASON_DELTAS_SQL,
    "career_peaks": CAREER_PEAKS_SQL,
    "career_totals": CAREER_TOTALS_SQL,
    "season_leaders_by_stat": SEASON_LEADERS_BY_STAT_SQL,
    "season_leaders_stream": SEASON_LEADERS_STREAM_SQL,
    "namesake_report": NAMESAKE_REPORT_SQL,
    "orphan_names": ORPHAN_NAMES_SQL,
    "bio_span_violations": BIO_SPAN_VIOLATIONS_SQL,
    "tot_row_consistency": TOT_ROW_CONSISTENCY_SQL,
    "position_counts": POSITION_COUNTS_SQL,
    "name_variants": NAME_VARIANTS_SQL,
    "players_by_birthplace": PLAYERS_BY_BIRTHPLACE_SQL,
    "eval_criteria": EVAL_CRITERIA_SQL,
    "eval_case_scores": EVAL_CASE_SCORES_SQL,
    "eval_summary": EVAL_SUMMARY_SQL,
    "eval_version_summary": EVAL_VERSION_SUMMARY_SQL,
    "eval_run_comparison": EVAL_RUN_COMPARISON_SQL,
    "criterion_hit_rates": CRITERION_HIT_RATES_SQL,
    "response_timeouts": RESPONSE_TIMEOUTS_SQL,
    "conversation_window": CONVERSATION_WINDOW_SQL,
    "conversation_exchange_pairs": CONVERSATION_EXCHANGE_PAIRS_SQL,
    "conversation_stats": CONVERSATION_STATS_SQL,
    "chat_turns_dedupe": CHAT_TURNS_DEDUPE_SQL,
}
