"""Passages that repeat with a fixed period: found, described and collapsed to one period.

A run is a longest stretch of words in which every word equals the one a
period later, over two periods and twelve words at least.  Periods are handled
in octaves.  For each octave, a document is exploded into overlapping tiles
with a row of boundaries, one in every stretch that a run of such a period
must match.  Tiles are solved independently: Z-functions to the right and to
the left of a boundary tell how far each period holds around it.  What they
find are fragments; these meet by document and period and are stitched to
whole runs.  Tiles are only made where six words occur again soon enough, place
after place, which every run does and ordinary text does not.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxscore.llm.tables import id_and_text, limit_batches, written

LEAST_WORDS = 12
_GRAM = LEAST_WORDS // 2  # a run matches itself in so many words at least
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)

_TILE_TYPE = pa.list_(pa.struct([*((c, pa.int32()) for c in ("octave", "start", "first", "boundaries")), ("words", pa.binary())]))
_TILES = "array<struct<octave int, start int, first int, boundaries int, words binary>>"
_DOCUMENTS = f"row long, doc_id long, n_words long, words_sha256 string, words string, tiles {_TILES}"
_FRAGMENTS = "row long, period int, start int, end int"
_RUNS = "array<struct<start int, period int, length int>>"


def octave(k: int) -> tuple[int, int, int]:
    """Least period, period beyond the largest one and distance of boundaries."""
    return (_GRAM << k if k else 1), 2 * _GRAM << k, _GRAM << k


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Words of consecutive texts, where each text's words begin, and all texts with single spaces and where they begin."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds -= bounds[0]
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = bounds[:-1][bounds[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    ends = np.append(np.cumsum(inside)[starts] - 1, inside.sum()).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data[inside])])
    word_bounds = np.searchsorted(starts, bounds)
    # The white space before a word becomes one space, unless the word is its text's first.
    later = np.ones(len(starts), bool)
    later[word_bounds[:-1][word_bounds[:-1] < len(starts)]] = False
    inside[starts[later] - 1] = True
    joined = np.where(_SPACE[data], 32, data)[inside].astype(np.uint8)
    return words, word_bounds, joined, np.append(0, np.cumsum(inside))[bounds]


def _next_time(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each word, how many words later the same text has the same six words again; a huge number if never."""
    never = np.iinfo(np.int64).max
    away = np.full(len(ids), never)
    if len(ids) < _GRAM:
        return away
    n = len(ids) - _GRAM + 1
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:n].astype(np.uint64)
    ids = ids.astype(np.uint64) + np.uint64(1)
    mixed = text * np.uint64(0x8EBC6AF09C88C6E3)
    for j, factor in enumerate(_FACTORS):
        mixed += ids[j : j + n] * factor
    mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed, kind="stable")
    again = mixed[order[1:]] == mixed[order[:-1]]
    away[order[:-1][again]] = (order[1:] - order[:-1])[again]
    for back in range(1, _GRAM):  # fewer than six words are left
        last = bounds[1:] - back
        away[last[last >= bounds[:-1]]] = never
    return away


def _tiles(ids: np.ndarray, bounds: np.ndarray, size: int) -> dict[int, list[dict]]:
    """Tiles of each text that can have a run; their boundaries span about ``size`` words, four distances at least."""
    away, found = _next_time(ids, bounds), {}
    longest = int(np.diff(bounds).max(initial=0))
    k = 0
    while 2 * octave(k)[0] <= longest:
        _, beyond, step = octave(k)
        edges = np.flatnonzero(np.diff(away < beyond, prepend=False, append=False))
        areas = edges.reshape(-1, 2)
        for begin, end in areas[np.diff(areas)[:, 0] >= step - _GRAM + 1].tolist():
            text = int(np.searchsorted(bounds, begin, "right")) - 1
            at_once = max(4, size // step)
            for first in range(begin, end + _GRAM - 1, step * at_once):
                boundaries = min(at_once, -(-(end + _GRAM - 1 - first) // step))
                start = max(int(bounds[text]), first - step)
                stop = min(int(bounds[text + 1]), first + step * boundaries + beyond)
                tile = {"octave": k, "start": start - int(bounds[text]), "first": first - start, "boundaries": boundaries}
                found.setdefault(text, []).append(tile | {"words": ids[start:stop].astype("<i4").tobytes()})
        k += 1
    return found


def z_function(s: list) -> list[int]:
    """For each place after the first, how many elements from there on equal the beginning."""
    n = len(s)
    z, left, right = [0] * n, 0, 0
    for i in range(1, n):
        k = 0
        if i < right:
            k = z[i - left]
            if k < right - i:
                z[i] = k
                continue
            k = right - i
        while i + k < n and s[k] == s[i + k]:
            k += 1
        if k:
            z[i], left, right = k, i, i + k
    return z


def around(words: list[int], at: int, k: int) -> list[tuple[int, int, int]]:
    """Periods of an octave that hold around a boundary: ``(period, start, end)``.

    From ``start`` until before ``end``, words equal those one period later.
    The view reaches one boundary distance to both sides.  Periods whose words
    over two periods have a smaller one are left out.
    """
    least, beyond, step = octave(k)
    begin, top = max(0, at - step), min(len(words), at + beyond)
    right = z_function(words[at : at + step + beyond])
    before = words[begin:at][::-1]
    left = z_function(before + [None] + words[begin:top][::-1])
    seen, found = [], []
    for q in range(1, min(top - at + 1, len(right), beyond)):
        if not right[q]:
            continue
        f, g = min(right[q], step), left[len(before) + 1 + top - at - q]
        if f + g >= q:
            if any(q % p == 0 and ahead >= f + q - p and back >= g for p, ahead, back in seen):
                continue
            seen.append((q, right[q], g))
        if q >= least and (f + g >= max(q, LEAST_WORDS - q) or f == step or g == step):
            found.append((q, at - g, at + f))
    return found


def _prepare(batches, size: int):
    """Each text's words and its tiles, under a number of its own."""
    from pyspark import TaskContext

    row = TaskContext.get().partitionId() << 33
    for batch in batches:
        words, bounds, joined, places = _words(batch.column("text"))
        tiles = _tiles(words.dictionary_encode().indices.to_numpy(), bounds, size)
        texts = [joined[a:b].tobytes() for a, b in zip(places.tolist(), places[1:].tolist())]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.arange(row, row + len(texts))),
                batch.column("doc_id"),
                pa.array(np.diff(bounds)),
                pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                pa.array([t if i in tiles else None for i, t in enumerate(texts)], pa.binary()).cast(pa.string()),
                pa.array([tiles.get(i, []) for i in range(len(texts))], _TILE_TYPE),
            ],
            ["row", "doc_id", "n_words", "words_sha256", "words", "tiles"],
        )
        row += len(texts)


def _solve(batches):
    for batch in batches:
        out = []
        for t in batch.to_pylist():
            words, step = np.frombuffer(t["words"], "<i4").tolist(), octave(t["octave"])[2]
            for at in range(t["first"], t["first"] + step * t["boundaries"], step):
                out += [(t["row"], q, t["start"] + a, t["start"] + b) for q, a, b in around(words, at, t["octave"])]
        columns = zip(*out) if out else [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, [pa.int64()] + [pa.int32()] * 3)], ["row", "period", "start", "end"])


def _stitched(fragments: DataFrame) -> DataFrame:
    """Whole runs ``row, start, length, period`` from overlapping fragments, each with its smallest period."""
    in_order = Window.partitionBy("row", "period").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    parted = fragments.withColumn("apart", F.when(F.col("start") <= reached, 0).otherwise(1))
    whole = (
        parted.withColumn("part", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row", "period", "part")
        .agg(F.min("start").alias("start"), (F.max("end") - F.min("start") + F.col("period")).alias("length"))
        .where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), 2 * F.col("period")))
    )
    return whole.groupBy("row", "start", "length").agg(F.min("period").alias("period"))


def _collapse(batches):
    """Drop the words after the first period of every run."""
    for batch in batches:
        kept = []
        for text, runs in zip(batch.column("words").to_pylist(), batch.column("runs").to_pylist()):
            if not runs:
                kept.append(None)
                continue
            words = text.split(" ")
            change = np.zeros(len(words) + 1, np.int64)
            for r in runs:
                change[r["start"] + r["period"]] += 1
                change[r["start"] + r["length"]] -= 1
            kept.append(" ".join([words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]))
        others = [c for c in batch.schema.names if c != "words"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(kept, pa.string())], [*others, "collapsed"])


def periodic_runs(docs: DataFrame, tile: int = 4096) -> DataFrame:
    """The runs of every whole text, and the text without their repetitions.

    Returns ``doc_id, n_words, words_sha256, runs, collapsed``, one row for
    each row of ``docs``, also where ``doc_id`` repeats or is null.  Words are
    parted by white space of ASCII; ``words_sha256`` is the digest of all of
    them with single spaces.  ``runs`` holds ``start`` (number of the first
    word, from 0), ``period`` and ``length`` in words, by start and period, and
    is null without any.  ``collapsed`` keeps the words that no run contains
    after its first period; it is null where there is no run.  Null and empty
    texts have no words.
    """
    limit_batches(docs.sparkSession)
    prepared = written(id_and_text(docs).mapInArrow(lambda batches: _prepare(batches, tile), _DOCUMENTS), "words-and-tiles")
    tiles = prepared.select("row", F.explode("tiles").alias("t")).select("row", "t.*")
    fragments = tiles.repartition("row", "octave", "start").mapInArrow(_solve, _FRAGMENTS)
    runs = _stitched(fragments).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    return prepared.drop("tiles").join(runs, "row", "left").drop("row").select("doc_id", "n_words", "words_sha256", "runs", "words").mapInArrow(
        _collapse, f"doc_id long, n_words long, words_sha256 string, runs {_RUNS}, collapsed string"
    )


def longest_runs(docs: DataFrame) -> DataFrame:
    """The number of runs, the longest one and digests of all runs and of the collapsed text, for every document.

    Of runs with the same length, the first and then the one with the smallest
    period is described; documents without a run have nulls there.
    """
    first = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))))
    length, period = -F.col("best.shorter").cast("long"), F.col("best.period").cast("long")
    return periodic_runs(docs).withColumn("best", first).select(
        "doc_id",
        F.coalesce(F.size("runs"), F.lit(0)).cast("long").alias("n_runs"),
        F.col("best.start").cast("long").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.coalesce(F.concat(F.array_join(lines, "\n"), F.lit("\n")), F.lit("")), 256).alias("runs_sha256"),
        F.coalesce(F.sha2("collapsed", 256), "words_sha256").alias("collapsed_sha256"),
    )
