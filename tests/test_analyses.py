"""Properties of the analyses that have no single reference statement."""

from __future__ import annotations

import json
import math
import random
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from boxscore.operators import careers, cohorts, league, preview
from boxscore.plans import queries as q
from boxscore.plans.lookups import FUNCTIONS, PlayerLookup, answer_calls
from boxscore.plans.templates import run_template
from boxscore.sources.tables import BIO_ORDER, current_lines, latest_per_row_id, read_table, resolved_lines
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def odd(spark):
    folder = data_dir("odd")
    return current_lines(read_table(spark, folder, "season_lines")), read_table(spark, folder, "player_bios")


def test_approximate_similarity_recall(spark, odd):
    cur, bios = odd
    exact = cohorts.similar_players_exact(cur, bios, 5).select("target", "player")
    approx = cohorts.similar_players_approx(cur, bios, 5)
    n = exact.count()
    hits = exact.intersect(approx.select("target", "player")).count()
    assert hits / n >= 0.9
    # Every target with a candidate gets a row, and scores are exact.
    assert exact.select("target").distinct().subtract(approx.select("target").distinct()).count() == 0
    assert approx.groupBy("target").count().filter("count > 5").count() == 0


def test_similarity_search_is_exact_among_clusters_and_outliers(spark):
    """A dense cluster, equal players, far outliers and a player without a position, against brute force."""
    rng = random.Random(5)
    means = [[rng.gauss(10, 0.05) for _ in range(7)] for _ in range(60)] + [[3.0] * 7] * 8
    means += [[rng.uniform(-300, 300) for _ in range(7)] for _ in range(12)]
    stats = list(cohorts.SIMILARITY_WEIGHTS)
    names = [f"p{i:02d}" for i in range(len(means))]
    rows = [(n, season, *m) for n, m in zip(names, means) for season in (2000, 2001, 2002)]
    blank = {c: F.lit(None).cast("double") for c in ["ws", "fg_pct", "fg3_pct", "ft_pct"]}
    lines = spark.createDataFrame(rows, ["player", "season", *stats]).withColumns(blank)
    position = lambda i: None if i == 0 else "" if i == 1 else "G" if i % 3 else "G-F"
    bios = spark.createDataFrame([(n, position(i)) for i, n in enumerate(names)], "name string, position string").withColumns(
        {c: F.lit(None).cast("string") for c in ["year_start", "year_end", "height", "weight", "college"]}
    )

    def score(a, b):
        return sum(w * ((x - y) * (100 if s == "ts_pct" else 1)) ** 2 for (s, w), x, y in zip(cohorts.SIMILARITY_WEIGHTS.items(), a, b))

    want = set()
    for i, target in enumerate(names):
        fits = [j for j in range(len(names)) if j != i and None not in (position(i), position(j)) and position(i) in position(j)]
        best = sorted((round(score(means[i], means[j]), 6), names[j]) for j in fits)[:5]
        want |= {(target, rank, name) for rank, (_, name) in enumerate(best, 1)}
    got = cohorts.similar_players_exact(lines, bios, 5).select("target", "rank", "player").collect()
    assert {tuple(r) for r in got} == want


@pytest.mark.parametrize("same_time", [False, True])
def test_similarity_search_over_many_cells_equals_brute_force(spark, monkeypatch, same_time):
    """Cells of 15 players, with equal players, several biographies and players without one."""
    monkeypatch.setattr(cohorts, "CELL", 15)
    rng = random.Random(7)
    stats = list(cohorts.SIMILARITY_WEIGHTS)
    scale = lambda s: 0.01 if s == "ts_pct" else 1.0
    means = [[rng.gauss(0, 3) * scale(s) for s in stats] for _ in range(240)] + [[1.0 * scale(s) for s in stats]] * 20
    names = [f"p{i * 7 % 260:03d}" for i in range(260)]
    first = [rng.randrange(1950, 2010) for _ in names]
    rows = [(n, year + i * 4, *m) for n, year, m in zip(names, first, means) for i in range(3)]
    blank = {c: F.lit(None).cast("double") for c in ["ws", "fg_pct", "fg3_pct", "ft_pct"]}
    lines = spark.createDataFrame(rows, ["player", "season", *stats]).withColumns(blank)
    listed = [[], ["G"], ["F", "G-F"], ["C"], ["F"]]
    positions = [listed[i % 5] for i in range(260)]
    bios = spark.createDataFrame([(n, p) for n, ps in zip(names, positions) for p in ps], "name string, position string").withColumns(
        {c: F.lit(None).cast("string") for c in ["year_start", "year_end", "height", "weight", "college"]}
    )
    want = set()
    for i, target in enumerate(names):
        fits = [
            j for j in range(260)
            if j != i and positions[j] and (not positions[i] or any(positions[i][0] in p for p in positions[j]))
            and (not same_time or abs(first[i] - first[j]) <= 8)
        ]
        score = lambda j: sum(w * ((means[i][n] - means[j][n]) / scale(s)) ** 2 for n, (s, w) in enumerate(cohorts.SIMILARITY_WEIGHTS.items()))
        want |= {(target, rank, name) for rank, (_, name) in enumerate(sorted((round(score(j), 6), names[j]) for j in fits)[:5], 1)}
    got = cohorts.similar_players_exact(lines, bios, 5, same_time=same_time)
    assert {(r.target, r.rank, r.player) for r in got.collect()} == want
    if not same_time:
        near = cohorts.similar_players_approx(lines, bios, 5, probes=4).collect()
        assert len({(r.target, r.rank, r.player) for r in near} & want) >= 0.9 * len(want)
        assert {r.target for r in near} == {target for target, *_ in want}


def test_similarity_search_makes_no_rows_of_pairs(spark, odd):
    """Pairs of players are scored inside tasks: as rows of a join they would fill the disks."""
    for search in (cohorts.similar_players_exact, cohorts.similar_players_approx):
        assert "Join" not in search(*odd)._jdf.queryExecution().executedPlan().toString()


def test_career_means_of_the_search_leave_no_shuffle_files(spark):
    """Shuffles of all season lines would otherwise fill the disks until the search ends."""
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    work = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    shuffles = lambda: {f.name for folder in disk.localDirsString() for f in Path(folder).rglob("shuffle_*.data")}
    player = F.concat(F.lit("p"), F.col("id") % 50)
    lines = spark.range(1000).select(
        F.col("id").alias("row_id"), F.lit(0).alias("ingested_at"), player.alias("player"), (2000 + F.col("id") % 7).cast("int").alias("season"),
        *[F.col("id").cast("double").alias(c) for c in careers.CAREER_FEATURES],
    )
    bios = spark.range(50).select(player.alias("name"), *[F.lit("G").alias(c) for c in BIO_ORDER])
    before, tables = shuffles(), set(work.glob("lines-*"))
    careers_table = cohorts._careers(latest_per_row_id(lines), bios, same_time=True)
    for _ in range(50):  # the files go in the background
        if not shuffles() - before:
            break
        time.sleep(0.2)
    assert not shuffles() - before
    assert set(work.glob("lines-*")) == tables
    assert careers_table.filter("positions = array('G') and last - first = 6").count() == 50


def test_similarity_top_k_is_prefix_of_top_k_plus_one(spark, odd):
    cur, bios = odd
    k3 = cohorts.similar_players_exact(cur, bios, 3).select("target", "rank", "player")
    k4 = cohorts.similar_players_exact(cur, bios, 4).filter("rank <= 3").select("target", "rank", "player")
    assert k3.exceptAll(k4).count() == 0 and k4.exceptAll(k3).count() == 0
    assert k3.filter(F.col("target") == F.col("player")).count() == 0


def test_comparison_flips_sign_when_pair_swaps(spark, odd):
    from boxscore.operators.careers import career_features, compare_players, consecutive_pairs

    cur, bios = odd
    feats = career_features(cur)
    pairs = consecutive_pairs(cur, "player")
    swapped = pairs.select(F.col("player2").alias("player1"), F.col("player1").alias("player2"))
    a = compare_players(feats, bios, pairs).select("player1", "player2", "metric", "difference")
    b = compare_players(feats, bios, swapped).select(
        F.col("player2").alias("player1"), F.col("player1").alias("player2"), "metric",
        (-F.col("difference")).alias("difference"),
    )
    joined = a.join(b, ["player1", "player2", "metric"]).collect()
    assert len(joined) == a.count()
    for r in joined:
        x, y = r[3], r[4]
        assert (x is None and y is None) or abs(x - y) <= 0.1 + 1e-9


def test_consecutive_pairs_follow_binary_order(spark, odd):
    from boxscore.operators.careers import consecutive_pairs

    cur, _ = odd
    names = sorted({r["player"] for r in cur.select("player").distinct().collect()}, key=lambda s: s.encode())
    want = list(zip(names, names[1:]))
    got = sorted((r["player1"], r["player2"]) for r in consecutive_pairs(cur, "player").collect())
    assert got == sorted(want)


def test_distinct_counts_within_bound(spark, odd):
    cur, _ = odd
    approx = {r["season"]: r for r in league.distinct_players_per_season_approx(cur).collect()}
    exact = cur.filter(F.col("season").isNotNull()).groupBy("season").agg(
        F.countDistinct("player").alias("players"),
        F.countDistinct(F.when(F.col("team") != "TOT", F.col("team"))).alias("teams"),
    )
    for r in exact.collect():
        for c in ["players", "teams"]:
            got, want = approx[r["season"]][c], r[c]
            if want < 100:
                assert got == want
            else:
                assert abs(got - want) <= 0.05 * want


def test_quantiles_are_values_of_the_right_rank(spark, odd):
    cur, _ = odd
    res = resolved_lines(cur).filter(F.col("season").isNotNull() & F.col("pts").isNotNull())
    values = {}
    for r in res.select("season", "pts").collect():
        values.setdefault(r["season"], []).append(r["pts"])
    for r in league.league_stat_quantiles_approx(res).collect():
        vals = sorted(values[r["season"]])
        n = len(vals)
        assert r["n"] == n
        for qv, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            target = math.ceil(qv * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_preview_is_repeatable_and_current(spark, odd):
    cur, _ = odd
    a = preview.table_preview(cur, "row_id").collect()
    b = preview.table_preview(cur.repartition(7), "row_id").collect()
    assert a == b and len(a) == 5
    by_id = {r["row_id"]: r for r in cur.join(
        spark.createDataFrame(a, cur.schema).select("row_id"), "row_id", "left_semi").collect()}
    assert len(by_id) == 5 and all(by_id[r["row_id"]] == r for r in a)


def test_schema_snapshot_samples_rows_consistently(spark):
    folder = data_dir("odd")
    snap = q.schema_snapshot(spark, folder)
    again = q.schema_snapshot(spark, folder)
    assert sorted(map(tuple, snap.collect())) == sorted(map(tuple, again.collect()))
    lines = snap.filter(F.col("table_name") == "season_lines").orderBy("ordinal").collect()
    assert [r["column_name"] for r in lines][:3] == ["row_id", "season", "player"]
    assert all(len(r["samples"]) == 5 for r in lines)


def test_templates_check_the_sort_column(spark, odd):
    cur, bios = odd
    rows = run_template(cur, bios, "efficiency_metrics", season=2010, position="C", min_games=20,
                        sort_by="WS/48", limit=5).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    with pytest.raises(ValueError):
        run_template(cur, bios, "position_leaders", position="G", season=2010,
                     stat_category="pts; DROP TABLE x", limit=5)
    with pytest.raises(ValueError):
        run_template(cur, bios, "unknown", player_name="x")


def test_lookups_shape_answers(spark, odd):
    cur, bios = odd
    name = cur.filter(F.col("player").isNotNull()).orderBy("row_id").first()["player"]
    look = PlayerLookup(cur, bios)
    stats = look.get_player_career_stats(name)
    assert stats["player"] == name and "ppg" in stats
    assert look.get_player_career_stats("Nobody At All") == {"error": "No stats found for Nobody At All."}
    assert isinstance(look.get_player_season_progression(name), list)
    assert isinstance(look.get_player_profile(name), str)
    calls = spark.createDataFrame(
        [("compare_players", name, "Nobody At All"), ("bogus", name, None)],
        "function string, player1 string, player2 string",
    )
    got = {r["function"]: json.loads(r["answer"]) for r in answer_calls(cur, bios, calls).collect()}
    assert got["compare_players"] == {"error": f"Could not find stats for both {name} and Nobody At All."}
    assert "error" in got["bogus"]


@pytest.mark.parametrize("block", [1, 2, 3])
def test_block_numbering_does_not_change_conversation_results(spark, block):
    from boxscore.operators.conversations import conversation_exchange_pairs, conversation_window

    turns = read_table(spark, data_dir("odd"), "chat_turns")
    for fn in (conversation_window, conversation_exchange_pairs):
        small = sorted(map(tuple, fn(turns, block=block).collect()), key=repr)
        whole = sorted(map(tuple, fn(turns).collect()), key=repr)
        assert small == whole


def test_block_pairing_does_not_change_season_deltas(spark, odd):
    cur, _ = odd
    res = resolved_lines(cur)
    small = sorted(map(tuple, league.season_deltas(res, block=1).collect()), key=repr)
    whole = sorted(map(tuple, league.season_deltas(res, block=1000).collect()), key=repr)
    assert small == whole


def test_team_roster_changes_match_brute_force(spark, odd):
    cur, _ = odd
    rosters = {}
    for r in cur.filter(F.col("team").isNotNull() & (F.col("team") != "TOT") & F.col("season").isNotNull()).collect():
        rosters.setdefault((r["team"], r["season"]), set()).add(r["player"])
    want = {}
    for (team, season), now in rosters.items():
        before = rosters.get((team, season - 1), set())
        want[(team, season)] = (len(now - before), len(before - now), len(now & before))
    got = {(r["team"], r["season"]): (r["joined"], r["left"], r["kept"])
           for r in league.team_roster_changes(cur).collect()}
    assert got == want


def test_search_for_one_player_matches_search_for_all(spark, odd):
    cur, bios = odd
    extra = bios.limit(1).withColumns({"name": cur.select("player").limit(1).scalar(), "position": F.lit(None).cast("string")})
    bios = bios.unionByName(extra)
    everyone = cohorts.similar_players(cur, bios, 3)
    names = cur.select(F.col("player").alias("name")).distinct().orderBy("name").limit(20)
    few = cohorts.similar_to(cur, bios, names, 3)
    want = everyone.join(names.select(F.col("name").alias("target")), "target", "left_semi").select(few.columns)
    assert sorted(map(repr, few.collect())) == sorted(map(repr, want.collect())) and few.count() > 20


def test_lookup_keeps_null_fields_and_limit(spark, odd):
    cur, bios = odd
    name = cur.orderBy("row_id").first()["player"]
    look = PlayerLookup(cur.withColumn("fg3_pct", F.lit(None).cast("double")), bios)
    assert look.get_player_career_stats(name)["fg3_pct"] is None
    assert len(look.find_similar_players(name, limit=2)) <= 2
    assert look.find_similar_players("Nobody At All") == [{"error": "No stats found for Nobody At All."}]


def test_snapshot_describes_an_empty_table(spark):
    rows = preview.schema_sample_snapshot({"t": spark.createDataFrame([], "a int, b string")}).orderBy("ordinal").collect()
    assert [(r.column_name, r.data_type, r.samples) for r in rows] == [("a", "int", []), ("b", "string", [])]


def test_null_team_comes_last_in_efficiency_ties(spark, odd):
    from boxscore.operators.reports import efficiency_leaders

    cur, bios = odd
    line = cur.orderBy("row_id").limit(1).withColumns({"player": F.lit("A"), "season": F.lit(2010), "games": F.lit(50), "per": F.lit(9.0)})
    tied = line.withColumns({"team": F.lit(None).cast("string"), "ws": F.lit(1.0)}).unionByName(line.withColumns({"team": F.lit("BOS"), "ws": F.lit(2.0)}))
    bio = bios.limit(1).withColumns({"name": F.lit("A"), "position": F.lit("C")})
    assert [r.ws for r in efficiency_leaders(tied, bio, 2010, "C", 20, "per", 5).orderBy("rank").collect()] == [2.0, 1.0]


def test_white_space_is_no_player_and_several_totals_are_reported(spark, odd):
    from boxscore.operators.quality import tot_row_consistency
    from boxscore.sources.ingest import clean_season_lines

    line = odd[0].orderBy("row_id").limit(1).withColumns({"season": F.lit(2010), "team": F.lit("TOT")})
    _, bad = clean_season_lines(line.withColumn("player", F.lit("\t\u00a0")))
    assert [r.reason for r in bad.collect()] == ["missing player"]
    twice = line.unionByName(line.withColumn("row_id", F.col("row_id") + 1))
    assert [(r.field, r.tot_value) for r in tot_row_consistency(twice).collect()] == [("tot_lines", 2.0)]


def test_calls_without_a_name_get_the_functions_own_answer(spark, odd):
    """A made-up batch in which every function is called with a NULL name."""
    calls = [(f, None, None) for f in FUNCTIONS if f != "compare_players"] + [("compare_players", "x", None), ("other", None, None)]
    rows = answer_calls(*odd, spark.createDataFrame(calls, "function string, player1 string, player2 string")).collect()
    assert {r.function: json.loads(r.answer) for r in rows} == {
        "get_player_profile": "No profile found for None.",
        "get_player_career_stats": {"error": "No stats found for None."},
        "get_player_season_progression": [{"error": "No season stats found for None."}],
        "find_similar_players": [{"error": "No stats found for None."}],
        "analyze_player_strengths": {"error": "No position data found for None."},
        "compare_players": {"error": "Could not find stats for both x and None."},
        "other": {"error": "Unknown function other."},
    }


def test_consecutive_pairs_with_a_common_prefix(spark):
    names = sorted({f"The {i * 7919 % 3000:04d}" for i in range(2500)} | {"A", "", "é"}, key=str.encode)
    pairs = careers.consecutive_pairs(spark.createDataFrame([(n,) for n in names + [None, "A"]], "player string"), "player")
    assert sorted((r.player1, r.player2) for r in pairs.collect()) == sorted(zip(names, names[1:]))
