"""Position cohorts: baselines, strengths and weaknesses, and similar players.

A *cohort* of position P holds every biography whose position contains P as
a case-sensitive substring, so ``G`` takes in ``G-F`` and ``F-G`` while
``G-F`` matches neither ``G`` nor ``F-G``.  Containment is turned into an
equi-join on the substrings of each listed position
(:func:`boxscore.functions.text.substrings`), so no step compares every
position string with every other one.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from boxscore.functions.rounding import r1, r2
from boxscore.functions.text import substrings
from boxscore.operators.careers import career_features
from boxscore.sources.storage import delete_folder, new_folder, work_dir, write_step
from boxscore.sources.tables import first_bios

BASELINE_STATS = ["pts", "trb", "ast", "stl", "blk", "ts_pct", "per"]

# Strength categories in output order: (label, percent-difference column).
CATEGORIES = [
    ("scoring", "pts_pct"),
    ("rebounding", "trb_pct"),
    ("playmaking", "ast_pct"),
    ("defense", "defense_pct"),
    ("efficiency", "ts_pct_pct"),
    ("overall impact", "per_pct"),
]
STRENGTH_THRESHOLD = 15.0  # percent above (strength) or below (weakness) the baseline

# Weights of the similarity score; squared differences of career means.
SIMILARITY_WEIGHTS = {"pts": 1.0, "trb": 1.5, "ast": 1.5, "stl": 2.0, "blk": 2.0, "ts_pct": 0.5, "per": 3.0}
TS_PCT_SCALE = 100.0  # ts_pct differences are compared in percentage points
MIN_CANDIDATE_SEASONS = 3


def cohort_memberships(bios: DataFrame) -> DataFrame:
    """Rows (cohort, name, position): each distinct (name, position) biography
    pair once for every listed position value it contains."""
    pairs = bios.filter(F.col("position").isNotNull()).select("name", "position").distinct()
    positions = bios.filter(F.col("position").isNotNull()).select(F.col("position").alias("cohort")).distinct()
    expanded = pairs.select("name", "position", F.explode(substrings("position")).alias("cohort"))
    return expanded.join(positions, "cohort", "left_semi")


def position_baselines(current: DataFrame, bios: DataFrame) -> DataFrame:
    """Mean season stats of each position's cohort.

    Columns: position, avg_pts, avg_trb, avg_ast, avg_stl, avg_blk,
    avg_ts_pct, avg_per.  Means pool every current line of the cohort's names,
    so long careers weigh more; a line counts once per qualifying (name,
    position) pair, so a name with two qualifying positions counts twice.

    Lines are first reduced to per-player sums and counts (a partial
    aggregation, so a player with very many lines costs one row), then joined
    to the memberships and summed per cohort.
    """
    per_player = current.groupBy("player").agg(
        *[F.sum(c).alias(f"s_{c}") for c in BASELINE_STATS],
        *[F.count(c).alias(f"n_{c}") for c in BASELINE_STATS],
    )
    members = cohort_memberships(bios)
    joined = members.join(per_player, members["name"] == per_player["player"])
    summed = joined.groupBy(F.col("cohort").alias("position")).agg(
        *[F.sum(f"s_{c}").alias(f"s_{c}") for c in BASELINE_STATS],
        *[F.sum(f"n_{c}").alias(f"n_{c}") for c in BASELINE_STATS],
    )
    return summed.select(
        "position",
        *[
            F.when(F.col(f"n_{c}") > 0, F.col(f"s_{c}") / F.col(f"n_{c}")).alias(f"avg_{c}")
            for c in BASELINE_STATS
        ],
    )


def _pct(player: Column, base: Column) -> Column:
    """Percent above (+) or below (-) the baseline; NULL for a NULL or zero baseline."""
    return F.when(base != 0, (player / base - F.lit(1.0)) * F.lit(100.0))


def player_strengths(current: DataFrame, bios: DataFrame, names: DataFrame, features: DataFrame | None = None) -> DataFrame:
    """Strengths and weaknesses of every requested name against its position cohort.

    Columns: player, position, strengths, weaknesses, then ``_player``,
    ``_position_avg`` and ``_pct_difference`` for ppg, rpg, apg and per, and
    error.  The position is the first biography's; the baseline is that
    position's cohort mean.  A category above +15 % (unrounded) is a strength,
    below -15 % a weakness; defense is the mean of the steal and block
    percentages.  A name without a biography or with a NULL position gets
    ``No position data found for {name}.``; else one without lines gets
    ``No stats found for {name}.``.  ``features`` are the players'
    :func:`career_features`, where the caller has them already.
    """
    wanted = names.select(F.col("name").alias("player")).distinct()
    first = first_bios(bios).select(F.col("name").alias("player"), "position", F.lit(True).alias("_bio"))
    feats = (career_features(current) if features is None else features).withColumn("_stats", F.lit(True))
    base = position_baselines(current, bios)
    df = (
        wanted.join(first, "player", "left")
        .join(feats, "player", "left")
        .join(base, "position", "left")
    )
    for c in BASELINE_STATS:
        df = df.withColumn(f"{c}_pct", _pct(F.col(c), F.col(f"avg_{c}")))
    df = df.withColumn("defense_pct", (F.col("stl_pct") + F.col("blk_pct")) / 2)
    ok = F.col("_bio").isNotNull() & F.col("position").isNotNull() & F.col("_stats").isNotNull()

    def labels(sign: int) -> Column:
        return F.array_compact(
            F.array(
                *[
                    F.when(F.col(col) * sign > STRENGTH_THRESHOLD, F.lit(name))
                    for name, col in CATEGORIES
                ]
            )
        )

    def shown(c: Column) -> Column:
        return F.when(ok, c)

    out = [
        "player",
        shown(F.col("position")).alias("position"),
        shown(labels(1)).alias("strengths"),
        shown(labels(-1)).alias("weaknesses"),
    ]
    for label, stat in [("ppg", "pts"), ("rpg", "trb"), ("apg", "ast"), ("per", "per")]:
        out += [
            shown(r1(stat)).alias(f"{label}_player"),
            shown(r1(f"avg_{stat}")).alias(f"{label}_position_avg"),
            shown(r1(f"{stat}_pct")).alias(f"{label}_pct_difference"),
        ]
    error = (
        F.when(
            F.col("_bio").isNull() | F.col("position").isNull(),
            F.format_string("No position data found for %s.", F.col("player")),
        ).when(
            F.col("_stats").isNull(),
            F.format_string("No stats found for %s.", F.col("player")),
        )
    )
    return df.select(*out, error.alias("error"))


def strength_label_counts(strengths: DataFrame) -> DataFrame:
    """How many players of each position carry each strength and weakness label.

    Columns: position, kind, label, players.  Reads the rows of
    :func:`player_strengths` without an error; combinations without any
    player are absent.
    """
    ok = strengths.filter(F.col("error").isNull())
    s = ok.select("position", F.lit("strength").alias("kind"), F.explode("strengths").alias("label"))
    w = ok.select("position", F.lit("weakness").alias("kind"), F.explode("weaknesses").alias("label"))
    return s.unionByName(w).groupBy("position", "kind", "label").agg(F.count("*").alias("players"))


# --------------------------------------------------------------------------
# Similar players
# --------------------------------------------------------------------------


def _score(c: str, t: str) -> Column:
    """Weighted squared distance between candidate prefix ``c`` and target prefix ``t``.

    Summed left to right in the order pts, trb, ast, stl, blk, ts_pct, per.
    """
    total = None
    for feat, weight in SIMILARITY_WEIGHTS.items():
        diff = F.col(f"{c}{feat}") - F.col(f"{t}{feat}")
        if feat == "ts_pct":
            diff = diff * F.lit(TS_PCT_SCALE)
        term = F.pow(diff, F.lit(2.0)) if weight == 1.0 else F.pow(diff, F.lit(2.0)) * F.lit(weight)
        total = term if total is None else total + term
    return total


def _complete(prefix: str = "") -> Column:
    cond = F.lit(True)
    for feat in SIMILARITY_WEIGHTS:
        cond = cond & F.col(f"{prefix}{feat}").isNotNull()
    return cond


def _similarity_inputs(feats: DataFrame, bios: DataFrame):
    """Targets and candidates of the similarity search, keyed for an equi-join.

    Both sides carry ``(_filtered, _key)``.  A target with a biography uses
    ``(true, position of its first bio)``; one without any biography uses
    ``(false, '')`` and is matched against every candidate.  A candidate is
    listed under ``(true, s)`` for every substring ``s`` of each of its bio
    positions, and once under ``(false, '')``.  Targets whose first bio has a
    NULL position get no key and therefore no rows.
    """
    first = first_bios(bios).select(F.col("name").alias("player"), "position", F.lit(True).alias("_bio"))
    targets = feats.join(first, "player", "left")
    targets = targets.withColumns(
        {
            "_filtered": F.col("_bio").isNotNull(),
            "_key": F.when(F.col("_bio").isNull(), F.lit("")).otherwise(F.col("position")),
        }
    )
    bio_positions = bios.select(F.col("name").alias("player"), "position").distinct()
    keys = bio_positions.filter(F.col("position").isNotNull()).select(
        "player", F.lit(True).alias("_filtered"), F.explode(substrings("position")).alias("_key")
    ).unionByName(bio_positions.select("player", F.lit(False).alias("_filtered"), F.lit("").alias("_key")))
    keys = keys.distinct()
    cands = feats.filter((F.col("seasons") >= MIN_CANDIDATE_SEASONS) & _complete())
    cands = keys.join(cands, "player")
    return targets, cands


def _nearest(k: int, pairs: DataFrame) -> DataFrame:
    """The ``k`` best candidates of each target among scored ``pairs``; ties go by name."""
    order = W.partitionBy("target").orderBy("similarity_score", "player")
    scored = pairs.filter(F.col("player") != F.col("target")).withColumn("similarity_score", _score("c_", "t_"))
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


CELL = 10_000  # candidates that a cell holds on average
SCALE = {f: math.sqrt(w) * (TS_PCT_SCALE if f == "ts_pct" else 1.0) for f, w in SIMILARITY_WEIGHTS.items()}


def _points(players: pd.DataFrame) -> np.ndarray:
    """Career means as points whose squared distance is the score."""
    return players[list(SCALE)].to_numpy(float) * list(SCALE.values())


def _cell_centres(players: DataFrame, sample: int) -> np.ndarray:
    """Centres of cells with about :data:`CELL` players each, fitted to at most ``sample`` of them by a few rounds of k-means."""
    points = _points(players.orderBy(F.xxhash64("player"), "player").limit(sample).select(*SCALE).toPandas())
    centres = points[: math.ceil(players.count() / CELL)]
    for _ in range(8):
        own = _own_cell(points, centres)
        size = np.bincount(own, minlength=len(centres))[:, None]
        sums = np.stack([np.bincount(own, x, len(centres)) for x in points.T], axis=1)
        centres = np.where(size > 0, sums / np.maximum(size, 1), centres)
    return centres


def _away(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all points of ``a`` and ``b``, right up to :func:`_slack`."""
    return (a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1)


def _slack(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """More than the rounding error of :func:`_away` in each row."""
    return 1e-12 * ((a**2).sum(axis=1) + (b**2).sum(axis=1).max(initial=0.0))[:, None]


def _own_cell(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The cell of each point: that of its nearest centre."""
    parts = np.array_split(points, len(points) // 1000 + 1)
    return np.concatenate([_away(part, centres).argmin(axis=1) if len(part) else np.empty(0, int) for part in parts])


def _cells_in_reach(points: np.ndarray, bound: np.ndarray, centres: np.ndarray, probes: int | None) -> list[np.ndarray]:
    """The cells where a candidate can lie whose squared distance from the point is at most ``bound``.

    Candidates lie in the cell of their nearest centre.  So the way into
    another cell is at least as long as that to the plane halfway between the
    two centres.  With ``probes``, only so many of the nearest cells count,
    except for a point without any bound.
    """
    found = []
    between = np.linalg.norm(centres[:, None] - centres, axis=2)
    for at in range(0, len(points), 2000):
        part, reach = points[at : at + 2000], np.sqrt(bound[at : at + 2000])[:, None]
        away = _away(part, centres)
        with np.errstate(invalid="ignore"):  # no distance times no bound
            near = ~(away - away.min(axis=1, keepdims=True) > 2 * between[away.argmin(axis=1)] * reach + 2 * _slack(part, centres))
        if probes is not None and probes < len(centres):
            near &= (away <= np.partition(away, probes - 1)[:, probes - 1 : probes]) | np.isinf(reach)
        found += [np.flatnonzero(row) for row in near]
    return found


def _best_in_cell(targets: pd.DataFrame, cands: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best of ``cands`` for each target, among those that do not exceed its ``bound``.

    Columns: target and cand (row numbers), similarity_score.
    """
    same = [c for c in cands.columns if c not in ("player", "positions")]
    cands = cands.assign(kind=pd.factorize(cands["positions"].map(tuple))[0], at=np.arange(len(cands))).sort_values("player")
    # Of players equal in everything but the name, only the first can be among the best.
    cands = cands.groupby([*same, "kind"], dropna=False).head(k + 1)
    found = [pd.DataFrame({"target": np.empty(0, int), "cand": np.empty(0, int), "similarity_score": np.empty(0)})]
    kinds = cands.drop_duplicates("kind").set_index("kind")["positions"]
    for key, rows in targets.assign(at=np.arange(len(targets))).groupby("position", dropna=False):
        fits = cands if pd.isna(key) else cands[cands["kind"].isin([kind for kind, listed in kinds.items() if any(key in p for p in listed)])]
        if fits.empty:
            continue
        c, names = _points(fits), pd.Index(fits["player"])
        step = max(1, 2_000_000 // len(fits))
        for part in (rows.iloc[i : i + step] for i in range(0, len(rows), step)):
            t = _points(part)
            away = _away(t, c)
            itself = names.get_indexer(part["player"])
            away[np.flatnonzero(itself >= 0), itself[itself >= 0]] = np.inf
            if "first" in fits:
                years = lambda df, which: df[which].to_numpy(float)
                apart = (years(fits, "first") > years(part, "last")[:, None]) | (years(part, "first")[:, None] > years(fits, "last"))
                away[apart] = np.inf
            limit = part["bound"].to_numpy(float)[:, None]
            if np.isinf(limit).any() and len(fits) > k:
                limit = np.minimum(limit, np.partition(away, k - 1)[:, k - 1 : k])
            i, j = np.nonzero((away <= limit + 2 * _slack(t, c)) & np.isfinite(away))
            # The score itself, summed in the order of the weights.
            score = 0.0
            for f, weight in SIMILARITY_WEIGHTS.items():
                diff = fits[f].to_numpy(float)[j] - part[f].to_numpy(float)[i]
                score = score + (diff * TS_PCT_SCALE if f == "ts_pct" else diff) ** 2 * weight
            best = pd.DataFrame({"target": part["at"].to_numpy()[i], "cand": fits["at"].to_numpy()[j], "similarity_score": score, "order": j})
            found.append(best.sort_values(["target", "similarity_score", "order"]).groupby("target").head(k).drop(columns="order"))
    return pd.concat(found, ignore_index=True)


def _careers(current: DataFrame, bios: DataFrame, same_time: bool, features: DataFrame | None = None) -> DataFrame:
    """Career means of every player, the first biography's position and the positions of all biographies, as a written table.

    Finding the current lines and averaging them each shuffle all season lines.
    The lines are written in between, so that the disk holds one of the two shuffles at a time.
    """
    spark = current.sparkSession
    # Only the columns that settle the position of the first biography.
    first = first_bios(bios.select("name", "year_start", "year_end", "position")).select(F.col("name").alias("player"), "position")
    listed = bios.groupBy(F.col("name").alias("player")).agg(F.sort_array(F.collect_set("position")).alias("positions"))
    span = [F.min("season").alias("first"), F.max("season").alias("last")] if same_time else []

    def written(features: DataFrame) -> DataFrame:
        features = features.select("player", *SIMILARITY_WEIGHTS, "seasons", *[c for c in ("first", "last") if same_time])
        return write_step(features.join(first.join(listed, "player"), "player", "left"), new_folder(spark, "careers"))

    if features is not None and not same_time:
        return written(features)
    folder = new_folder(spark, "lines")
    try:
        lines = write_step(current.select("player", "season", *SIMILARITY_WEIGHTS), folder)
        return written(career_features(lines.withColumn("ws", F.lit(None).cast("double")), *span))  # win shares do not count here
    finally:
        delete_folder(spark, folder)


def _search(players: DataFrame, k: int, same_time: bool = False, probes: int | None = None, sample: int = 20_000) -> DataFrame:
    """The ``k`` nearest candidates of every player of :func:`_careers`, with unrounded scores.

    Columns: target, rank, player, similarity_score, ppg, rpg, apg.

    Candidates are dealt into cells around fitted centres, each the
    cell of its nearest centre, and every cell is searched by a task:

    1. *Bound.*  A target is compared with the candidates of its own cell.  The
       ``k``-th score bounds the true ``k``-th score from above.
    2. *Search.*  It is then compared with the candidates of all cells that can
       hold a better one, or of the nearest ``probes`` of them.

    Only the best candidates of each cell leave it, so neither rows nor disk
    grow with the number of pairs.
    """
    years = ["first", "last"] if same_time else []
    means = list(SIMILARITY_WEIGHTS)
    whole = players.filter(_complete())
    if same_time:
        whole = whole.filter("first is not null")
    possible = whole.filter((F.col("seasons") >= MIN_CANDIDATE_SEASONS) & F.col("positions").isNotNull())
    centres = _cell_centres(possible, sample)
    tasks = max(1, len(centres))
    types = dict(whole.dtypes)
    schema = lambda columns: ", ".join(f"{c} {types[c]}" for c in columns)

    def in_own_cell(batches):
        for batch in batches:
            if len(centres):
                own = _own_cell(_points(batch.select(means).to_pandas()), centres)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own)], [*batch.schema.names, "cell"])

    def placed(df: DataFrame, columns: list[str]) -> DataFrame:
        return df.select(*columns).mapInArrow(in_own_cell, f"{schema(columns)}, cell long").repartition(tasks, "cell")

    def bounded(t: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        best = _best_in_cell(t.assign(bound=np.inf), c.drop(columns="cell"), k).groupby("target")["similarity_score"].agg(["size", "max"])
        bound = np.full(len(t), np.inf)
        full = best[best["size"] == k]
        bound[full.index] = full["max"]
        return t.drop(columns="cell").assign(bound=bound, cells=_cells_in_reach(_points(t), bound, centres, probes))

    def searched(t: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        best = _best_in_cell(t, c.drop(columns="cell"), k)
        cand = c.iloc[best["cand"]]
        return pd.DataFrame(
            {"target": t["player"].to_numpy()[best["target"]], "player": cand["player"].to_numpy(), "similarity_score": best["similarity_score"]}
            | {name: cand[f].to_numpy() for name, f in (("ppg", "pts"), ("rpg", "trb"), ("apg", "ast"))}
        )

    asked = ["player", *means, *years, "position"]
    # A player whose first biography has no position is compared with nobody; one without a biography with everybody.
    targets = placed(whole.filter("positions is null or position is not null"), asked)
    cands = placed(possible, ["player", *means, *years, "positions"])
    near = targets.groupBy("cell").cogroup(cands.groupBy("cell")).applyInPandas(bounded, f"{schema(asked)}, bound double, cells array<long>")
    sent = near.select(*asked, "bound", F.explode("cells").alias("cell")).repartition(tasks, "cell")
    found = sent.groupBy("cell").cogroup(cands.groupBy("cell")).applyInPandas(
        searched, "target string, player string, similarity_score double, ppg double, rpg double, apg double"
    )
    order = W.partitionBy("target").orderBy("similarity_score", "player")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("target", "rank", "player", "similarity_score", "ppg", "rpg", "apg")


def similar_players_exact(
    current: DataFrame, bios: DataFrame, k: int = 5, same_time: bool = False, features: DataFrame | None = None
) -> DataFrame:
    """The ``k`` nearest candidates of every player, with unrounded scores.

    Columns: target, rank, player, similarity_score, ppg, rpg, apg.  With
    ``same_time=True`` only candidates count whose career, from first to last
    season, shares a year with the target's.  The career means are written to
    the work folder when the function is called, since several steps read them.
    ``features`` are the players' :func:`career_features`, where the caller has
    them already; ``same_time=True`` needs more and computes its own.
    """
    work_dir(current.sparkSession)  # registers a checkpoint folder where none is set
    return _search(_careers(current, bios, same_time, features), k, same_time)


def similar_players(
    current: DataFrame, bios: DataFrame, k: int = 5, same_time: bool = False, features: DataFrame | None = None
) -> DataFrame:
    """The ``k`` most similar players of every player with stats.

    Columns: target, rank, player, similarity_score, ppg, rpg, apg, error.
    Candidates have a biography, another name, at least three distinct
    seasons and no NULL career mean.  A target with a biography is compared
    only with candidates one of whose bio positions contains its first bio's
    position (a NULL position yields no rows); a target without a biography
    is compared with every candidate.  Lower scores are closer; ties go by
    name.  The score is rounded to two places and the candidate's means to
    one.  A target with a NULL career mean gets one row with
    ``Incomplete stats for {name}.``.  With ``same_time=True`` careers must
    overlap in time; a target without any season then has no similar players.
    ``features`` is as in :func:`similar_players_exact`.
    """
    work_dir(current.sparkSession)  # registers a checkpoint folder where none is set
    players = _careers(current, bios, same_time, features)
    return _rounded(_search(players, k, same_time)).unionByName(_incomplete(players))


def similar_to(current: DataFrame, bios: DataFrame, names: DataFrame, k: int = 5, features: DataFrame | None = None) -> DataFrame:
    """The rows of :func:`similar_players` for the few players in ``names``.

    Each name is scored against its whole cohort in one pass, without a
    search grid.  Names without lines have no rows.  ``features`` is as in
    :func:`similar_players_exact`.
    """
    feats = career_features(current) if features is None else features
    targets, cands = _similarity_inputs(feats.select("player", *SIMILARITY_WEIGHTS, "seasons"), bios)
    asked = targets.join(names.select(F.col("name").alias("player")).distinct(), "player", "left_semi")
    side = lambda p: [F.col(f).alias(f"{p}{f}") for f in SIMILARITY_WEIGHTS]
    t = asked.filter(_complete()).select(F.col("player").alias("target"), "_filtered", "_key", *side("t_"))
    c = cands.select("_filtered", "_key", "player", *side("c_"))
    found = _nearest(k, t.join(c, ["_filtered", "_key"])).withColumnsRenamed({"c_pts": "ppg", "c_trb": "rpg", "c_ast": "apg"})
    return _rounded(found).unionByName(_incomplete(asked))


def _rounded(found: DataFrame) -> DataFrame:
    return found.select(
        "target",
        F.col("rank").cast("int").alias("rank"),
        "player",
        r2("similarity_score").alias("similarity_score"),
        r1("ppg").alias("ppg"),
        r1("rpg").alias("rpg"),
        r1("apg").alias("apg"),
        F.lit(None).cast("string").alias("error"),
    )


def _incomplete(feats: DataFrame) -> DataFrame:
    """An error row for every player with a NULL career mean."""
    return feats.filter(~_complete()).select(
        F.col("player").alias("target"),
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("player"),
        *[F.lit(None).cast("double").alias(c) for c in ["similarity_score", "ppg", "rpg", "apg"]],
        F.format_string("Incomplete stats for %s.", F.col("player")).alias("error"),
    )


def similar_players_approx(current: DataFrame, bios: DataFrame, k: int = 5, probes: int = 8, sample: int = 20_000) -> DataFrame:
    """Approximate ``k`` nearest candidates with exact scores.

    Columns: target, rank, player, similarity_score.  The search is that of
    :func:`similar_players_exact`, but a target is scored against the
    candidates in the ``probes`` nearest cells at most.  One that finds fewer
    than ``k`` in its own cell looks everywhere, so that every target has a
    row whenever it can.  The cells are fitted to at most ``sample`` players.
    """
    work_dir(current.sparkSession)  # registers a checkpoint folder where none is set
    return _search(_careers(current, bios, False), k, probes=probes, sample=sample).select("target", "rank", "player", "similarity_score")
