"""Exact Jaccard join of texts on word shingles, filtered under several global orders.

Two sets with a Jaccard similarity of at least t share a shingle among the
first |s| - ceil(t |s|) + 1 of each, under any order of all shingles.  Two
orders are used, both with shingles that many texts share last, so that common
passages create no candidates.  Candidates share a prefix shingle under the
first order and under the second, early enough in both for the rest to
suffice; then their whole texts are compared.

Large groups of near copies must not be compared pair by pair.  So equal sets
count as one node, and every node is first compared with the smallest nodes
that share one of its MinHash values, if they agree in several.  The links found make provisional
components, and the join proper looks only for links between those.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxscore.llm.components import components
from boxscore.llm.tables import id_and_text, limit_batches, passing_tables, read_documents, written

_SLOTS = 1 << 24  # counters of the frequency sketch, one byte each, whatever the input's size
_BLOCK = 1 << 13
_LEAST = 8  # MinHash values that look for provisional links
_AGREE = 3  # of them must agree before whole texts are compared
_U = np.uint64
_SHIFT = _U(40)  # from a hash to its counter
_STEPS = [_U(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3)]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) > 200_000:  # bounds memory only
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_words = _WordHashes()  # emptied after each task: Spark keeps its Python workers for other work


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles; of a shorter text, one for all its words.

    Words are runs of characters other than space, tab and line breaks, with A-Z in lower case.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(_words.__getitem__, words), _U, len(words))
    n = min(len(words), size)
    if not n:
        return hashes
    total = np.full(len(words) - n + 1, n, _U)
    for i in range(n):
        total = _mixed(total + hashes[i : len(words) - n + 1 + i] * _STEPS[i % 8])
    return np.unique(total)


def _common_classes(docs: DataFrame, size: int) -> np.ndarray:
    """How common the shingles of each counter are: 0 up to the usual load, then a logarithm."""

    def count(batches):
        counts = np.zeros(_SLOTS, np.uint8)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                at = shingles(text, size) >> _SHIFT
                counts[at] += counts[at] < 255
        _words.clear()
        blocks = [zlib.compress(c.tobytes(), 1) for c in counts.reshape(-1, _BLOCK)]
        yield pa.RecordBatch.from_pydict({"block": pa.array(range(len(blocks)), pa.int32()), "counts": blocks})

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
                sums[block] = sums.get(block, 0) + np.frombuffer(zlib.decompress(counts), np.uint8).astype(np.int64)
        levels = [np.rint(4 * np.log2(1 + c)).astype(np.uint8).tobytes() for c in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array(levels, pa.binary())], ["block", "levels"])

    sums = docs.select("text").mapInArrow(count, "block int, counts binary").repartition("block").mapInArrow(add, "block int, levels binary").toArrow()
    levels = np.zeros((_SLOTS // _BLOCK, _BLOCK), np.uint8)
    for block, row in zip(sums.column("block").to_pylist(), sums.column("levels").to_pylist()):
        levels[block] = np.frombuffer(row, np.uint8)
    load = 2 ** (np.arange(256) / 4) - 1
    usual = np.bincount(levels.ravel(), minlength=256) @ load / _SLOTS
    return np.ceil(np.log2(np.maximum(load / (usual + 4 * np.sqrt(usual) + 4), 1))).astype(np.uint8)[levels.ravel()]


def _prefix(own: np.ndarray, classes: np.ndarray, percent: int, seed: int) -> np.ndarray:
    """The shingles of which similar sets share one, in the order that ``seed`` sets, common ones last."""
    first = len(own) + percent * len(own) // -100 + 1 if len(own) else 0
    common = classes[own >> _SHIFT].astype(_U) << _U(56)
    return own[np.argsort(common | _mixed(own + _U(seed)) >> _U(8))[:first]].view(np.int64)


def _prefixes(docs: DataFrame, size: int, percent: int, model) -> DataFrame:
    """``doc_id, n, same, least, one``: set size, digest, MinHash values, and the prefix under the first order."""

    def make(batches):
        import xxhash

        for batch in batches:
            n, same, least, one = [], [], [], []
            for text in batch.column("text").to_pylist():
                own = shingles(text, size)
                n.append(len(own))
                same.append(xxhash.xxh3_128_digest(own.tobytes()))
                least.append([int(own[_mixed(own ^ step).argmin()].view(np.int64)) for step in _STEPS[:_LEAST]] if len(own) else [])
                one.append(_prefix(own, model.value, percent, 1))
            arrays = [pa.array(n, pa.int64()), pa.array(same, pa.binary()), *(pa.array(x, pa.list_(pa.int64())) for x in (least, one))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", "n", "same", "least", "one"])
        _words.clear()

    return docs.mapInArrow(make, "doc_id long, n long, same binary, least array<long>, one array<long>")


def _second_prefixes(docs: DataFrame, size: int, percent: int, model) -> DataFrame:
    """``doc_id, n, two``: set size and the prefix under the second order."""

    def make(batches):
        for batch in batches:
            sets = [shingles(text, size) for text in batch.column("text").to_pylist()]
            two = pa.array([_prefix(own, model.value, percent, 2) for own in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), two], ["doc_id", "n", "two"])
        _words.clear()

    return docs.mapInArrow(make, "doc_id long, n long, two array<long>")


def _only(table: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows whose ``doc_id`` occurs in ``pairs``, and a few more, without shuffling ``table``.

    The ids set bits in a map of fixed size (one megabyte); with more ids it lets more rows through.
    """
    slot = lambda c: F.xxhash64(c).bitwiseAND(F.lit((1 << 23) - 1))
    slots = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(slot("id").alias("s"))
    words = slots.groupBy(F.shiftright("s", 6).alias("w")).agg(F.expr("bit_or(shiftleft(1L, cast(s & 63 as int)))").alias("bits")).toPandas()
    bits = np.zeros(1 << 17, np.int64)
    bits[words.w.to_numpy(np.int64)] = words.bits.to_numpy(np.int64)
    model = table.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def wanted(s):
        return (model.value[s // 64] >> (s % 64)) & 1 == 1

    return table.where(wanted(slot("doc_id")))


def _verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole texts are similar enough."""

    def compare(batches):
        known: dict[int, np.ndarray] = {}

        def own(doc_id, text):
            if doc_id not in known:
                if len(known) > 100:
                    known.clear()
                known[doc_id] = shingles(text, size)
            return known[doc_id]

        for batch in batches:
            keep = []
            for a, b, text_a, text_b in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "text_a", "text_b"))):
                x, y = own(a, text_a), own(b, text_b)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
        _words.clear()

    with passing_tables(docs.sparkSession) as passing:
        texts = passing(_only(docs, pairs), "compared-texts")
        side = lambda c: texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))
        joined = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
        return written(joined.mapInArrow(compare, "a long, b long"), "similar-pairs")


def _reachable(n_a: Column, place_a: Column, n_b: Column, place_b: Column, percent: int) -> Column:
    """Whether sets that first meet at these places of one order can still share enough.

    Later shared shingles leave less, so a pair that is similar passes at its
    first one, and any that fails at its first one fails at all.
    """
    return (100 + percent) * F.least(n_a - place_a, n_b - place_b) >= percent * (n_a + n_b)


def _equal_sets(full: DataFrame) -> DataFrame:
    """``a, b``: every text whose set equals that of a smaller ``doc_id``, with the smallest one."""
    equal = full.groupBy("same").agg(F.min("doc_id").alias("b"), F.count("*").alias("rows")).where("rows > 1")
    return written(full.select("same", F.col("doc_id").alias("a")).join(equal, "same").where("a != b").select("a", "b"), "equal-sets")


def _provisional_links(full: DataFrame, copies: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Similar pairs among each text and the smallest texts with the same MinHash values."""
    nodes = full.join(copies.select(F.col("a").alias("doc_id")), "doc_id", "left_anti")
    with passing_tables(docs.sparkSession) as passing:
        minima = passing(nodes.select("doc_id", F.posexplode("least").alias("place", "shingle")), "minima")
        hubs = minima.groupBy("place", "shingle").agg(F.min("doc_id").alias("b"), F.count("*").alias("rows")).where("rows > 1")
        met = minima.join(hubs, ["place", "shingle"]).where("doc_id != b").groupBy(F.col("doc_id").alias("a"), "b").count()
        return _verified(passing(met.where(F.col("count") >= _AGREE).select("a", "b"), "near-pairs"), docs, size, percent)


def _candidates(full: DataFrame, copies: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of different provisional components that pass the filter of the first order."""
    state = components(links).select(F.col("node").alias("doc_id"), "component").unionByName(
        copies.select(F.col("a").alias("doc_id"), F.lit(None).cast("long").alias("component"))
    ).withColumn("known", F.lit(True))
    with passing_tables(full.sparkSession) as passing:
        labelled = passing(
            full.join(state, "doc_id", "left").where("known is null or component is not null")
            .select("doc_id", "n", F.coalesce("component", "doc_id").alias("component"), "one"),
            "labelled-prefixes",
        )
        posted = labelled.select("doc_id", "n", "component", F.posexplode("one").alias("place", "shingle"))
        between = posted.groupBy("shingle").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").select("shingle")
        shared = passing(posted.join(between, "shingle", "left_semi"), "shared-shingles")
        a, b = (shared.select("shingle", *[F.col(c).alias(f"{c}_{s}") for c in ("doc_id", "n", "component", "place")]) for s in "ab")
        possible = _reachable(F.col("n_a"), F.col("place_a"), F.col("n_b"), F.col("place_b"), percent) & (F.col("component_a") < F.col("component_b"))
        return written(a.join(b, "shingle").where(possible).select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct(), "first-filter")


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int, model) -> DataFrame:
    """The pairs that also pass the filter of the second order and are similar."""
    with passing_tables(docs.sparkSession) as passing:
        texts = passing(_only(docs, pairs), "candidate-texts")
        second = passing(_second_prefixes(texts, size, percent, model), "second-prefixes")
        side = lambda c: second.select(F.col("doc_id").alias(c), F.col("n").alias(f"n_{c}"), F.col("two").alias(f"two_{c}"))
        met = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("met", F.get(F.array_intersect("two_a", "two_b"), F.lit(0)))
        place = lambda c: F.array_position(f"two_{c}", F.col("met")) - 1
        both = met.where(_reachable(F.col("n_a"), place("a"), F.col("n_b"), place("b"), percent)).select("a", "b")
        return _verified(passing(both, "both-filters"), texts, size, percent)


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id``: groups of texts linked by Jaccard similarity.

    Two texts are linked if their sets of ``size``-word shingles have a
    similarity of ``percent`` or more; ``component_id`` is the smallest
    ``doc_id`` reachable.  A text of fewer words is one shingle.  Texts without
    words, null and empty ones are linked with nothing, nor are rows without
    ``doc_id``.
    """
    limit_batches(docs.sparkSession)
    docs = id_and_text(docs)
    model = docs.sparkSession.sparkContext.broadcast(_common_classes(docs, size))  # one byte for each counter
    with passing_tables(docs.sparkSession) as passing:
        made = passing(_prefixes(docs, size, percent, model), "prefixes")
        sets = written(made.select("doc_id", "n"), "set-sizes")
        full = made.where("n > 0 and doc_id is not null")
        copies = _equal_sets(full)
        links = _provisional_links(full, copies, docs, size, percent)
        pairs = _candidates(full, copies, links, percent)
    links = links.unionByName(_confirmed(pairs, docs, size, percent, model)).unionByName(copies)

    groups = components(links).select(F.col("node").alias("doc_id"), "component")
    return sets.join(groups, "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def near_copies(spark, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return similar_groups(read_documents(spark, folder), size=4, percent=85)
