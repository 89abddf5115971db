"""Periodic runs against a search that tries every period at every place."""

import hashlib

import numpy as np
import pytest

from boxscore.llm import repetitions
from tests.llm.rows import LONG, documents


def brute_force(words):
    """All runs (start, period, length) by comparing the text with itself at every distance."""
    best = {}
    for q in range(1, len(words) // 2 + 1):
        s = 0
        while s < len(words) - q:
            t = s
            while t < len(words) - q and words[t] == words[t + q]:
                t += 1
            if t - s + q >= max(12, 2 * q):
                best.setdefault((s, t - s + q), q)
            s = t + 1
    return sorted((s, q, n) for (s, n), q in best.items())


def collapsed(words, runs):
    dropped = {i for s, q, n in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts():
    random = np.random.default_rng(3)
    texts = [None, "", " \n", "a " * 11, "a " * 12, "a b " * 300, "a " * 700, LONG, "x y x y " * 9, ("a b c d e f g " * 2)[:-3]]
    for _ in range(150):  # few different words, so that runs of all periods occur and touch
        parts = []
        for _ in range(random.integers(1, 5)):
            block = [f"w{x}" for x in random.integers(0, random.integers(1, 12), random.integers(1, 60))]
            parts += (block * 9)[: random.integers(1, 4 * len(block) + 1)]
        texts.append(random.choice([" ", "\n", " \t "]).join(parts))
    return texts


@pytest.mark.parametrize("tile", [1, 4096])
def test_runs_equal_brute_force(spark, tile):
    texts = made_up_texts()
    rows = {r.doc_id: r for r in repetitions.periodic_runs(documents(spark, texts), tile).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        want, got = brute_force(words) if text is not LONG else [], rows[i * 3]
        assert [(r.start, r.period, r.length) for r in got.runs or []] == want
        assert got.n_words == len(words) and got.words_sha256 == hashlib.sha256(" ".join(words).encode()).hexdigest()
        assert got.collapsed == (collapsed(words, want) if want else None)


def test_longest_run_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b " * 8), (1, "a b " * 8), (1, "a b " * 8), (2, "one two")], "doc_id long, text string")
    rows = repetitions.longest_runs(docs).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in rows] == [
        (None, 1, 0, 16, 2, 8000), (1, 1, 0, 16, 2, 8000), (1, 1, 0, 16, 2, 8000), (2, 0, None, None, None, None)
    ]
    assert rows[0].runs_sha256 == hashlib.sha256(b"0,16,2\n").hexdigest() and rows[3].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert rows[0].collapsed_sha256 == hashlib.sha256(b"a b").hexdigest()
    assert repetitions.longest_runs(docs.limit(0)).count() == 0
