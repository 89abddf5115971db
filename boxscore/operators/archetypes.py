"""Playing styles: players grouped by their standardised career means.

The grouping is k-means in three steps, of which only small tables reach the
driver:

1. *Seeding.*  In a few rounds, every task draws players that lie far from the
   candidates found so far, with probabilities by squared distance.
2. *Start.*  Each candidate is weighted by the players nearest to it.  Many
   k-means runs over these few hundred weighted points find a good start.
3. *Refinement.*  All players are assigned to the nearest centre, and centres
   move to the mean of their players, until hardly any player changes groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxscore.operators.careers import career_features
from boxscore.sources.storage import work_dir

STYLE_STATS = ["pts", "trb", "ast", "stl", "blk", "ts_pct", "per"]
MIN_SEASONS = 3
ARCHETYPES = 8

_AT_ONCE = 2000  # points compared with all centres at once


def standardised_careers(current: DataFrame) -> DataFrame:
    """``player, z``: the career means of players with enough seasons and no NULL mean, each with mean 0 and deviation 1.

    A stat that is the same for all players counts as 0.
    """
    features = career_features(current).filter(F.col("seasons") >= MIN_SEASONS).dropna(subset=STYLE_STATS)
    features = features.select("player", *STYLE_STATS).checkpoint()
    spread = features.agg(*[f(c).alias(f"{name}_{c}") for c in STYLE_STATS for name, f in (("mean", F.avg), ("sd", F.stddev_pop))]).first()
    z = [(F.col(c) - spread[f"mean_{c}"]) / spread[f"sd_{c}"] if spread[f"sd_{c}"] else F.lit(0.0) for c in STYLE_STATS]
    return features.select("player", F.array(*z).alias("z"))


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("z").flatten().to_numpy().reshape(len(batch), -1)


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the centre nearest to each point; of equally near ones the first."""
    which, away = np.zeros(len(points), np.int64), np.zeros(len(points))
    for i in range(0, len(points), _AT_ONCE):
        part = points[i : i + _AT_ONCE]
        squares = sum((part[:, d, None] - centres[None, :, d]) ** 2 for d in range(part.shape[1]))
        which[i : i + _AT_ONCE] = squares.argmin(axis=1)
        away[i : i + _AT_ONCE] = squares.min(axis=1)
    return which, away


def _candidates(players: DataFrame, rounds: int, per_round: int) -> np.ndarray:
    """Points spread over all players: each round adds ``per_round`` of those far from the ones before."""
    found = np.array(players.orderBy(F.xxhash64("player"), "player").limit(1).select("z").toPandas()["z"].tolist())
    for number in range(rounds):

        def draw(batches, found=found):
            for batch in batches:
                points = _points(batch)
                away = _nearest(points, found)[1]
                chance = batch.column("chance").to_numpy()
                # The smallest of these keys are a sample without replacement, weighted by distance.
                key = -np.log(chance) / np.maximum(away, 1e-300)
                least = np.argsort(key)[:per_round]
                least = least[away[least] > 0]
                yield pa.RecordBatch.from_arrays([pa.array(key[least]), batch.column("z").take(pa.array(least))], ["key", "z"])

        chance = (F.pmod(F.xxhash64("player", F.lit(number)), F.lit(1 << 52)) + 1) / float((1 << 52) + 1)
        drawn = players.select("z", chance.alias("chance")).mapInArrow(draw, "key double, z array<double>")
        if more := [r.z for r in drawn.orderBy("key").limit(per_round).collect()]:
            found = np.vstack([found, more])
    return np.unique(found, axis=0)


def _start(points: np.ndarray, weights: np.ndarray, k: int, runs: int = 60) -> np.ndarray:
    """Centres of the best of many k-means runs over few weighted points."""
    if len(points) <= k:
        return points
    random, best, least = np.random.default_rng(0), points[:k], np.inf
    for _ in range(runs):
        centres = points[random.choice(len(points), 1, p=weights / weights.sum())]
        while len(centres) < k:
            chance = weights * _nearest(points, centres)[1]
            centres = np.vstack([centres, points[random.choice(len(points), 1, p=chance / chance.sum())]])
        cost = np.inf
        while True:
            which, away = _nearest(points, centres)
            total = np.bincount(which, weights, k)
            if (weights * away).sum() >= cost * (1 - 1e-6) or (total == 0).any():
                break
            cost = (weights * away).sum()
            centres = np.stack([np.bincount(which, weights * x, k) for x in points.T], axis=1) / total[:, None]
        if cost < least:
            best, least = centres, cost
    return best


def _assigned(players: DataFrame, centres: np.ndarray, before: np.ndarray | None):
    """Sums and sizes of the groups around ``centres``, how many players changed groups, and the farthest player."""
    k, width = centres.shape

    def totals(batches):
        for batch in batches:
            points = _points(batch)
            which, away = _nearest(points, centres)
            changed = np.ones(len(points), bool) if before is None else which != _nearest(points, before)[0]
            for group in np.unique(which):
                own = np.flatnonzero(which == group)
                far = own[away[own].argmax()]
                row = {"group": int(group), "size": len(own), "changed": int(changed[own].sum()), "sums": points[own].sum(axis=0).tolist()}
                yield pa.RecordBatch.from_pylist([row | {"far": float(away[far]), "z": points[far].tolist()}])

    found = players.select("z").mapInArrow(totals, "group long, size long, changed long, sums array<double>, far double, z array<double>")
    groups = found.groupBy("group").agg(
        F.sum("size").alias("size"),
        F.sum("changed").alias("changed"),
        F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width)]).alias("sums"),
        F.max(F.struct("far", "z")).alias("far"),
    )
    sums, sizes, rows = np.zeros((k, width)), np.zeros(k, np.int64), groups.collect()
    for r in rows:
        sums[r.group], sizes[r.group] = r.sums, r.size
    return sums, sizes, sum(r.changed for r in rows), max(r.far for r in rows)


def player_archetypes(current: DataFrame, k: int = ARCHETYPES, rounds: int = 100) -> DataFrame:
    """Every player's playing style, one of ``k`` groups of similar players.

    Columns: player, archetype, distance.  Players need three distinct seasons
    and no NULL among their career means of :data:`STYLE_STATS`.  Groups are
    numbered from 0 by descending scoring.  ``distance`` is the Euclidean
    distance between the player's standardised means and their average over
    the group.  Rounds end when at most one player in a thousand changes
    groups.  Only with fewer than ``k`` different players are there fewer
    groups.
    """
    work_dir(current.sparkSession)  # registers a checkpoint folder where none is set
    players = standardised_careers(current).checkpoint()
    if players.isEmpty():
        return players.select("player", F.lit(0).alias("archetype"), F.lit(0.0).alias("distance"))
    points = _candidates(players, rounds=4, per_round=200)
    centres = _start(points, _assigned(players, points, None)[1].astype(float), k)
    before = None
    for _ in range(rounds):
        sums, sizes, changed, far = _assigned(players, centres, before)
        if (sizes == 0).any() and far.far > 0:
            centres = centres.copy()
            centres[sizes.argmin()], before = far.z, None  # an empty group starts anew at the farthest player
            continue
        means = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
        if changed <= sizes.sum() / 1000:
            break
        before, centres = centres, means
    order = np.argsort(-means[:, 0], kind="stable")
    centres, means = centres[order], means[order]

    def styles(batches):
        for batch in batches:
            points = _points(batch)
            which = _nearest(points, centres)[0]
            distance = np.sqrt(((points - means[which]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([batch.column("player"), pa.array(which.astype(np.int32)), pa.array(distance)], ["player", "archetype", "distance"])

    return players.mapInArrow(styles, "player string, archetype int, distance double")
