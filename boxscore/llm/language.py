"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter of the n-grams that are typical of it.  All
filters share their hash functions and lie side by side: a table slot holds
one bit for each language, so two look-ups return all languages that contain
an n-gram.  The bits are counted per language, corrected by the filter's rate
of false positives, and the language with the largest share wins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxscore.llm.tables import id_and_text, read_documents, written

_N = 4
_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> np.ndarray:
    """Hashes of all n-grams of lower-cased letters; any run of other characters counts as one space."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    letter = _letters()[points]
    keep = letter.copy()
    keep[0] = True
    keep[1:] |= letter[:-1]
    points = np.where(letter, points, 32)[keep].astype(np.uint64)
    n = len(points) - _N + 1
    if n < 1:
        return np.empty(0, np.uint64)
    mixed = sum(points[i : i + n] * _FACTORS[i] for i in range(_N))
    return mixed ^ (mixed >> np.uint64(29))


@dataclass
class LanguageFilters:
    """Bloom filters of all languages, ``slots`` x bytes with one bit per language."""

    languages: list[str]
    table: np.ndarray
    false_rate: np.ndarray

    @staticmethod
    def of(grams: dict[str, np.ndarray], bits_per_gram: int = 16) -> "LanguageFilters":
        """Filters sized by the largest set of n-grams."""
        languages = sorted(grams)
        most = max((len(g) for g in grams.values()), default=1)
        table = np.zeros((1 << max(10, (most * bits_per_gram).bit_length()), -(-len(languages) // 8) or 1), np.uint8)
        for i, name in enumerate(languages):
            for at in LanguageFilters._slots(grams[name], len(table)):
                table[at, i // 8] |= 1 << i % 8
        filled = np.unpackbits(table, axis=1, bitorder="little")[:, : len(languages)].mean(axis=0)
        return LanguageFilters(languages, table, filled**2)

    @staticmethod
    def _slots(grams: np.ndarray, slots: int):
        shift = np.uint64(64 - (slots.bit_length() - 1))
        return (grams * _FACTORS[1]) >> shift, (grams * _FACTORS[3]) >> shift

    def shares(self, text: str) -> np.ndarray:
        """For each language, the share of the text's n-grams that it contains."""
        grams = ngrams(text)
        one, two = self._slots(grams, len(self.table))
        counts = []
        for column in self.table.T:
            masks = np.bincount(column[one] & column[two], minlength=256)
            counts.append(masks @ np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"))
        share = np.concatenate(counts)[: len(self.languages)] / max(1, len(grams))
        return np.clip((share - self.false_rate) / (1 - self.false_rate), 0, 1)


def _sample(ids: DataFrame, per_language: int) -> DataFrame:
    """The ``per_language`` rows of each language whose ``doc_id`` has the smallest hashes.

    Counts of hash ranges tell which ranges can hold them, so that only few
    rows beyond the sample are ranked, however many a language has.
    """
    hashed = ids.withColumn("hash", F.xxhash64("doc_id")).withColumn("range", F.shiftright("hash", 52))
    lower = Window.partitionBy("lang").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = hashed.groupBy("lang", "range").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(lower), F.lit(0)))
    near = hashed.join(F.broadcast(ranges.where(F.col("before") < per_language).select("lang", "range")), ["lang", "range"])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "doc_id"))
    return near.withColumn("place", place).where(F.col("place") <= per_language).select("doc_id", "lang")


def _sample_texts(labelled: DataFrame, per_language: int) -> DataFrame:
    """``doc_id, text, lang`` of the sample.  Its bounded ids go to the texts, which are never shuffled."""
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    chosen = _sample(written(rows.select("doc_id", "lang"), "labelled-ids"), per_language)
    return rows.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")


def fit(labelled: DataFrame, per_language: int = 2000) -> LanguageFilters:
    """Learn from ``doc_id, text, lang``, from at most ``per_language`` documents of each language.

    The sample is fixed by a hash of ``doc_id``.  Rows without text or
    language are left out.  An n-gram is typical of a language if it is seen
    there three times or more, and at least half as often, in proportion, as
    in any other language.
    """

    def count(batches):
        for batch in batches:
            found: dict[str, list[np.ndarray]] = {}
            for name, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                found.setdefault(name, []).append(ngrams(text))
            for name, grams in found.items():
                gram, n = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(gram), pa.string()), pa.array(gram.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    counts = _sample_texts(labelled, per_language).mapInArrow(count, "lang string, gram long, n long")
    table = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).where("n > 2").toPandas()
    table["rate"] = table.n / table.groupby("lang").n.transform("sum")
    typical = table[table.rate >= table.groupby("gram").rate.transform("max") / 2]
    return LanguageFilters.of({name: g.gram.to_numpy(np.int64).view(np.uint64) for name, g in typical.groupby("lang")})


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id, lang_pred, score`` for every whole text.

    ``score`` is the share of the text's n-grams that the language contains.
    Texts that are null or have no letter, and all texts if no language was
    learned, are ``und`` with score 0.  Ties go to the first name.
    """
    model = docs.sparkSession.sparkContext.broadcast(filters)  # its size follows the bounded sample

    def predict(batches):
        filters = model.value
        for batch in batches:
            names, scores = [], []
            for text in batch.column("text").to_pylist():
                known = bool(text) and bool(filters.languages) and any(map(str.isalpha, text))
                shares = filters.shares(text) if known else np.zeros(1)
                best = int(shares.argmax())
                names.append(filters.languages[best] if known else "und")
                scores.append(float(shares[best]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return id_and_text(docs).mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out_languages(spark, folder: str) -> DataFrame:
    """Predict every document's language from the labels of two thirds of them."""
    docs = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return identify(docs, fit(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
