"""Text quality by the votes of the most similar labelled texts.

A text's terms are its byte trigrams and a few about its form: its length, how
often it repeats words and how many signs it has.  Latent semantic analysis of
a bounded sample of labelled texts turns term counts into short vectors.  The
sample's vectors are sent to every worker, which takes blocks of documents,
computes their cosines with the whole sample in one matrix product, and lets
the nearest neighbours vote by their similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxscore.llm.tables import id_and_text, limit_batches, read_documents

_BUCKETS = 2048  # trigrams are hashed to so many terms
_FORM = {"words": 16, "letters": 12, "repeated": 12, "signs": 12, "capitals": 12}  # values of each term about form
_AT_ONCE = 256  # texts in one matrix
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SIGN = np.isin(np.arange(256), list(b"#*$%&|<>!@^~=+_\\/{}[]"))
_CAPITAL = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_TERMS = _BUCKETS + sum(_FORM.values())


def term_weights(texts: pa.Array) -> np.ndarray:
    """A row for each text: dampened counts of hashed trigrams, scaled to length 1, then the terms of its form."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds -= bounds[0]
    n, size = len(texts), np.diff(bounds)
    owner = np.repeat(np.arange(n), size)
    grams = np.zeros((n, _BUCKETS))
    if len(data) > 2:
        code = (data[:-2].astype(np.uint32) << 16) | (data[1:-1].astype(np.uint32) << 8) | data[2:]
        bucket = (code * np.uint32(2654435761)) >> np.uint32(32 - (_BUCKETS.bit_length() - 1))
        within = owner[:-2] == owner[2:]
        grams = np.bincount((owner[:-2] * _BUCKETS + bucket)[within], minlength=n * _BUCKETS).reshape(n, -1)
        grams = np.log1p(grams)
        grams /= np.maximum(np.linalg.norm(grams, axis=1, keepdims=True), 1e-9)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(begins)
    lengths = np.append(np.cumsum(inside)[starts] - 1, inside.sum()).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(lengths), pa.py_buffer(data[inside])])
    different = np.unique(owner[starts] * (len(starts) + 1) + words.dictionary_encode().indices.to_numpy()) // (len(starts) + 1)
    count = lambda where: np.bincount(owner[where], minlength=n)
    n_words, total = count(starts), np.maximum(count(inside), 1)
    form = {
        "words": np.log2(n_words + 1),
        "letters": total / np.maximum(n_words, 1),
        "repeated": 10 * (1 - np.bincount(different, minlength=n) / np.maximum(n_words, 1)),
        "signs": 40 * count(_SIGN[data]) / total,
        "capitals": 12 * count(_CAPITAL[data]) / total,
    }
    parts = [grams]
    for name, values in _FORM.items():
        # A value counts for the two whole numbers next to it, so that near values are similar.
        at = np.clip(form[name], 0, values - 1.001)
        part, low = np.zeros((n, values)), at.astype(np.int64)
        part[np.arange(n), low], part[np.arange(n), low + 1] = 1 - (at - low), at - low
        parts.append(part / np.linalg.norm(part, axis=1, keepdims=True) / 2)
    return np.hstack(parts).astype(np.float32)


@dataclass
class Neighbours:
    """The latent space and the labelled vectors in it."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @staticmethod
    def of(terms: np.ndarray, labels: np.ndarray, dimensions: int) -> "Neighbours":
        """Fit by inverse document frequencies and the leading singular vectors, found by subspace iteration."""
        weights = np.sqrt(np.log1p(len(terms) / (1 + (terms > 0).sum(axis=0)))).astype(np.float32)
        x = terms * weights
        axes = np.random.default_rng(0).normal(size=(x.shape[1], min(dimensions + 16, *x.shape))).astype(np.float32)
        for _ in range(6):
            axes, _ = np.linalg.qr(x.T @ (x @ axes))
        _, _, turn = np.linalg.svd(x @ axes, full_matrices=False)
        model = Neighbours(weights, (axes @ turn.T)[:, :dimensions], np.empty(0), labels.astype(np.float32))
        model.vectors = model.place(terms)
        return model

    def place(self, terms: np.ndarray) -> np.ndarray:
        """Vectors of length 1 in the latent space."""
        y = (terms * self.weights) @ self.axes
        return y / np.maximum(np.linalg.norm(y, axis=1, keepdims=True), 1e-9)

    def scores(self, terms: np.ndarray, nearest: int) -> np.ndarray:
        """Share of label 1 among the nearest neighbours, weighted by similarity."""
        cosines = self.place(terms) @ self.vectors.T
        k = min(nearest, len(self.labels))
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        # Votes fall off with the distance in relation to the farthest of the neighbours.
        gap = 1 - np.take_along_axis(cosines, near, axis=1)
        votes = 1 / (gap + gap.mean(axis=1, keepdims=True) + 1e-6)
        return np.clip((votes * self.labels[near]).sum(axis=1) / votes.sum(axis=1), 0, 1)


def fit(labelled: DataFrame, dimensions: int = 64) -> Neighbours | None:
    """Learn from ``text, label`` with labels 0 and 1; the vectors of all rows are collected, so pass a bounded sample."""

    def terms(batches):
        for batch in batches:
            for i in range(0, len(batch), _AT_ONCE):
                rows = batch.slice(i, _AT_ONCE)
                counted = [r.tobytes() for r in term_weights(rows.column("text")).astype("<f2")]
                yield pa.RecordBatch.from_arrays([pa.array(counted, pa.binary()), rows.column("label")], ["terms", "label"])

    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("label").cast("int").alias("label")).where("label in (0, 1)")
    found = rows.mapInArrow(terms, "terms binary, label int").toArrow()
    if not len(found):
        return None
    matrix = np.frombuffer(b"".join(found.column("terms").to_pylist()), "<f2").reshape(len(found), _TERMS).astype(np.float32)
    return Neighbours.of(matrix, found.column("label").to_numpy(), dimensions)


def quality_scores(docs: DataFrame, model: Neighbours | None, nearest: int = 15) -> DataFrame:
    """``doc_id, score`` from 0 to 1 for every whole text; null and empty texts are judged by their form.

    Without any labelled text, every score is 0.5.
    """
    if model is None:
        return id_and_text(docs).select("doc_id", F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size follows the bounded sample

    def score(batches):
        for batch in batches:
            for i in range(0, len(batch), _AT_ONCE):
                rows = batch.slice(i, _AT_ONCE)
                scores = shared.value.scores(term_weights(rows.column("text")), nearest)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(scores.astype(np.float64))], ["doc_id", "score"])

    limit_batches(docs.sparkSession)
    return id_and_text(docs).mapInArrow(score, "doc_id long, score double")


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = 6000) -> DataFrame:
    """``text, label`` of at most ``size`` labelled documents, fixed by a hash of their ids.

    A document with several labels counts with each of them; ids without a
    document or without a label are left out.
    """
    chosen = labels.where("doc_id is not null and label is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(size)
    return docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "label")), "doc_id").select("text", "label")


def held_out_quality(spark, folder: str) -> DataFrame:
    """Score every document after learning from the labels of two thirds of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return quality_scores(docs, fit(labelled_sample(docs, labels))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
