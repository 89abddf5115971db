"""Exact copies, near copies and shards against brute force."""

import numpy as np
import pytest

from boxscore.llm import exact_copies, sharding, similar_texts
from tests.llm.rows import TEXTS, documents


@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_exact_copies(spark, keep, pick):
    rows = exact_copies.exact_copies(documents(spark), keep=keep, fan_in=2).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        same = [i * 3 for i, t in enumerate(TEXTS) if (t or "") == (TEXTS[row.doc_id // 3] or "")]
        assert (row.keep_id, row.group_size, row.kept) == (pick(same), len(same), row.doc_id == pick(same))


def test_exact_copies_across_many_runs(spark):
    """Copies in every one of 20 runs, some without an identifier, merged three runs at a time."""
    texts = [f"text {i % 7}" for i in range(200)]
    rows = spark.createDataFrame([(None if i % 5 == 0 else i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for keep, pick in (("smallest", min), ("largest", max)):
        got = exact_copies.exact_copies(rows.repartition(20), keep=keep, fan_in=3).collect()
        found = {(r.text_sha256, r.keep_id, r.group_size) for r in got}
        want = [[i for i in range(n, 200, 7)] for n in range(7)]
        assert {(k, n) for _, k, n in found} == {(pick(i for i in g if i % 5), len(g)) for g in want} and len(found) == 7


def brute_groups(texts, size, percent):
    sets = []
    for t in texts:
        words = (t or "").encode().lower().split()
        n = min(size, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return [(len(s), g * 3) for s, g in zip(sets, group)]


def test_near_copies_match_brute_force(spark):
    # Made-up texts: chains of small edits, a passage that all share, and one large group.
    random = np.random.default_rng(5)
    passage = [f"p{i}" for i in range(30)]
    texts = list(TEXTS)
    for length in (20, 60, 150):
        words = [f"w{x}" for x in random.integers(0, 5000, length)] + passage
        for _ in range(25):
            words = list(words)
            words[random.integers(len(words))] = f"n{random.integers(10**6)}"
            texts.append(" ".join(words))
    texts += [" ".join([f"u{x}" for x in random.integers(0, 10**6, k)] + passage) for k in range(2, 12)]
    for size, percent in ((4, 85), (5, 80)):
        got = similar_texts.similar_groups(documents(spark, texts), size, percent).collect()
        want = brute_groups(texts, size, percent)
        assert {r.doc_id // 3: (r.n_shingles, r.component_id) for r in got} == dict(enumerate(want))


@pytest.mark.parametrize("rows", [1, 2, 3, 17, 1000])
def test_permutation_runs_both_ways(rows):
    there = sharding.permuted(np.arange(rows), rows, seed=4)
    assert sorted(there) == list(range(rows))
    assert (sharding.permuted(there, rows, seed=4, backwards=True) == np.arange(rows)).all()


def test_shards_are_even_and_reproducible(spark):
    got = sharding.shuffled_shards(documents(spark), 5).collect()
    slots = {}
    for row in got:
        slots.setdefault(row.shard, []).append(row.slot)
        assert row.size == len((TEXTS[row.doc_id // 3] or "").encode()) + 16
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {2, 3} and len(got) == len(TEXTS)
    again = sharding.shuffled_shards(documents(spark).repartition(1), 5).collect()
    assert sorted(got) == sorted(again)


def test_empty_tables(spark):
    none = documents(spark).limit(0)
    assert exact_copies.exact_copies(none).count() == 0
    assert similar_texts.similar_groups(none).count() == 0
    assert sharding.shuffled_shards(none, 5).count() == 0
