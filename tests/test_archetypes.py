"""The grouping of players keeps its laws, compared with many k-means runs over all players."""

from __future__ import annotations

import numpy as np
import pytest

from boxscore.operators import archetypes
from boxscore.sources.tables import current_lines, read_table
from tests.conftest import data_dir


def lines_of(spark, players):
    """Three season lines for each made-up player, all with the same stats."""
    rows = [(f"p{i:03d}", season, *map(float, stats)) for i, stats in enumerate(players) for season in (2001, 2002, 2003)]
    kinds = ", ".join(f"{c} double" for c in [*archetypes.STYLE_STATS, "ws"])
    return spark.createDataFrame([(*r, 0.0) for r in rows], f"player string, season int, {kinds}")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_groups_are_tight_and_nearly_as_good_as_the_best(spark, scale):
    current = current_lines(read_table(spark, data_dir(scale), "season_lines"))
    z = {r.player: r.z for r in archetypes.standardised_careers(current).collect()}
    rows = archetypes.player_archetypes(current).collect()
    assert sorted(r.player for r in rows) == sorted(z)
    points, group = np.array([z[r.player] for r in rows]), np.array([r.archetype for r in rows])
    assert np.allclose(points.mean(axis=0), 0, atol=1e-9) and np.allclose(points.std(axis=0), 1)
    assert set(group) == set(range(8))
    means = np.stack([points[group == g].mean(axis=0) for g in range(8)])
    away = np.sqrt(((points[:, None] - means) ** 2).sum(axis=2))
    own = away[np.arange(len(points)), group]
    assert np.allclose(own, [r.distance for r in rows])
    assert (own <= away.min(axis=1) + 1e-9).mean() >= 0.99
    best = archetypes._start(points, np.ones(len(points)), 8, runs=40)
    assert (own**2).sum() <= 1.03 * archetypes._nearest(points, best)[1].sum()


def test_few_different_players(spark):
    random = np.random.default_rng(0)
    eight = random.integers(0, 50, (8, 7))
    rows = archetypes.player_archetypes(lines_of(spark, np.repeat(eight, [90, 1, 1, 1, 1, 1, 1, 1], axis=0))).collect()
    assert len({r.archetype for r in rows}) == 8 and max(r.distance for r in rows) < 1e-9
    rows = archetypes.player_archetypes(lines_of(spark, np.repeat(eight[:3], 4, axis=0))).collect()
    assert len({r.archetype for r in rows}) == 3 and max(r.distance for r in rows) < 1e-9
    assert [r.distance for r in archetypes.player_archetypes(lines_of(spark, eight[:1])).collect()] == [0.0]
    assert archetypes.player_archetypes(lines_of(spark, eight[:1]).limit(0)).count() == 0
