"""Quality by neighbours: held-out accuracy on made-up texts, and defined scores for odd rows."""

import numpy as np

from boxscore.llm import neighbour_quality as nq
from tests.llm.rows import LONG, TEXTS, documents, prose


def text_of(label, seed):
    """Made-up prose, or the same with signs, bars or repeated words instead of sentences."""
    words = prose(seed, 60 + seed % 90).split(" ")
    if label:
        return " ".join(words) + "."
    return [" | ".join(words), "$$$ ".join(words), " ".join(w for w in words[:12] for _ in range(6))][seed % 3]


def test_held_out_accuracy(spark):
    labels = np.random.default_rng(0).integers(0, 2, 400).tolist()
    train = [(text_of(y, i), y) for i, y in enumerate(labels)] + [(None, None), ("without a label", None), (None, 0), ("", 0)]
    model = nq.fit(spark.createDataFrame(train, "text string, label int").repartition(3), dimensions=16)
    held_out = np.random.default_rng(1).integers(0, 2, 200).tolist()
    scores = {r.doc_id: r.score for r in nq.quality_scores(documents(spark, [text_of(y, 1000 + i) for i, y in enumerate(held_out)]), model).collect()}
    assert np.mean([(scores[i * 3] >= 0.5) == bool(y) for i, y in enumerate(held_out)]) > 0.97


def test_votes_come_from_the_nearest_by_cosine():
    random = np.random.default_rng(2)
    terms, labels = random.random((300, 40)).astype(np.float32), random.integers(0, 2, 300)
    model = nq.Neighbours.of(terms, labels, 8)
    for x, score in zip(terms[:20] + 0.1, model.scores(terms[:20] + 0.1, 5)):
        cosines = model.vectors @ model.place(x[None])[0]
        near = np.argsort(-cosines)[:5]
        gap = 1 - cosines[near]
        votes = 1 / (gap + gap.mean() + 1e-6)
        assert abs(score - (votes * labels[near]).sum() / votes.sum()) < 1e-3


def test_odd_rows_and_missing_labels(spark):
    texts = TEXTS + [LONG * 3]
    model = nq.fit(documents(spark, texts).selectExpr("text", "cast(doc_id % 2 as int) as label"))
    scored = nq.quality_scores(documents(spark, texts), model).collect()
    assert len(scored) == len(texts) and all(0 <= r.score <= 1 for r in scored)
    none = nq.fit(documents(spark).selectExpr("text", "cast(null as int) as label"))
    assert none is None and {r.score for r in nq.quality_scores(documents(spark), none).collect()} == {0.5}
    assert nq.quality_scores(documents(spark).limit(0), model).count() == 0
    docs = documents(spark)
    labels = spark.createDataFrame([(0, 1), (0, 0), (3, None), (None, 1), (999, 1)], "doc_id long, label int")
    assert sorted(r.label for r in nq.labelled_sample(docs, labels).collect()) == [0, 1]
