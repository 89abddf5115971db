"""Compressing vectors to short codes: one codebook entry for each part of a vector.

Vectors are cut into parts, and each part position has a codebook that is
fitted by rounds of assigning and averaging.  Vectors are kept in blocks, and
every part position of a block has a metric tree that is built middle-out:
anchors far from each other take the points nearest to them, the anchors'
balls are divided in the same way and merged pairwise into one root.  Each
ball caches the sum and number of its points.  A round passes every ball the
entries that may be nearest to some point in it; its children inherit what is
left, and a ball with a single entry left is added as a whole.  Only small
balls on a border between entries look at their points.  All results are
exact: vectors are integers, and an entry is struck off only if it is farther
for certain.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxscore.llm.tables import written

SCALE = 4096
_LARGEST = 1 << 27  # squared distances of larger integers could overflow
_BLOCK = 8192  # vectors in a block
_LEAF = 32  # points in a ball that is not divided further
_BLOCKS = "vec_ids array<long>, labels array<long>, points binary, trees array<struct<balls binary, order binary>>"


def _ball_type(width: int) -> np.dtype:
    """A ball in a tree's depth-first order: ``past`` is the ball after all below it; its points follow from ``begin``."""
    return np.dtype([("centre", "<f8", width), ("radius", "<f8"), ("total", "<i8", width), ("count", "<i8"), ("begin", "<i8"), ("past", "<i8"), ("leaf", "?")])


def _anchored(points: np.ndarray, own: np.ndarray) -> dict:
    """The tree of the given points, as nested balls."""
    p = points[own]
    centre = p.mean(axis=0)
    away = np.sqrt(((p - centre) ** 2).sum(axis=1))
    ball = {"centre": centre, "radius": away.max(), "total": p.sum(axis=0), "count": len(own)}
    if len(own) <= _LEAF or ball["radius"] == 0:
        return ball | {"own": own}
    anchor, near = np.zeros(len(own), np.int64), np.full(len(own), np.inf)
    farthest = int(away.argmax())
    for a in range(int(np.ceil(np.sqrt(len(own))))):
        to_new = np.sqrt(((p - p[farthest]) ** 2).sum(axis=1))
        closer = to_new < near
        anchor[closer], near[closer] = a, to_new[closer]
        farthest = int(near.argmax())
        if near[farthest] == 0:
            break
    return _merged([_anchored(points, own[anchor == a]) for a in np.unique(anchor)])


def _merged(balls: list[dict]) -> dict:
    """One ball over all, by merging the two with the smallest common ball again and again."""
    centres, radii = np.array([b["centre"] for b in balls]), np.array([b["radius"] for b in balls])
    reach = lambda c, r: (np.sqrt(((centres - c) ** 2).sum(axis=1)) + radii + r) / 2
    common = np.array([reach(c, r) for c, r in zip(centres, radii)])
    np.fill_diagonal(common, np.inf)
    for _ in range(len(balls) - 1):
        i, j = divmod(int(common.argmin()), len(balls))
        a, b = balls[i], balls[j]
        count = a["count"] + b["count"]
        centre = (a["total"] + b["total"]) / count
        radius = max(np.sqrt(((centre - x["centre"]) ** 2).sum()) + x["radius"] for x in (a, b))
        balls[i] = {"centre": centre, "radius": radius, "total": a["total"] + b["total"], "count": count, "below": (a, b)}
        centres[i], radii[i] = centre, radius
        common[j], common[:, j], gone = np.inf, np.inf, np.isinf(common[i])
        gone[[i, j]] = True
        common[i] = common[:, i] = np.where(gone, np.inf, reach(centre, radius))
    return balls[i] if len(balls) > 1 else balls[0]


def metric_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The balls of a tree over integer points in depth-first order, and the order of its points."""
    balls, order, begin = [], [], 0
    waiting = [_anchored(points, np.arange(len(points)))]
    while waiting:
        ball = waiting.pop()
        if isinstance(ball, int):
            balls[ball][5] = len(balls)  # all below it are done
            continue
        leaf = "own" in ball
        balls.append([ball["centre"], ball["radius"], ball["total"], ball["count"], begin, 0, leaf])
        waiting.append(len(balls) - 1)
        if leaf:
            order.append(ball["own"])
            begin += len(ball["own"])
        else:
            waiting += ball["below"]
    return np.array([tuple(b) for b in balls], _ball_type(points.shape[1])), np.concatenate(order)


def owners(balls: np.ndarray, points: np.ndarray, entries: np.ndarray):
    """(ball, entry) for each ball that one entry owns, and (ball, entries) for each divided leaf.

    ``points`` are in the tree's order.  The nearest entry owns a point; of
    equally near ones it is the first.
    """
    inherited = {0: np.arange(len(entries))}
    at, centres, radii = 0, balls["centre"], balls["radius"]
    while at < len(balls):
        maybe = inherited.pop(at)
        away = np.sqrt(((entries[maybe] - centres[at]) ** 2).sum(axis=1))
        slack = 2 * radii[at] + 1e-6 * (1 + away.max())  # far more than floating-point errors
        maybe = maybe[away <= away.min() + slack]
        if len(maybe) == 1:
            yield balls[at], int(maybe[0])
        elif balls["leaf"][at]:
            begin, end = balls["begin"][at], balls["begin"][at] + balls["count"][at]
            yield balls[at], maybe[((points[begin:end, None] - entries[maybe]) ** 2).sum(axis=2).argmin(axis=1)]
        else:
            inherited[at + 1] = inherited[int(balls["past"][at + 1])] = maybe
            at += 1
            continue
        at = int(balls["past"][at])


def _as_blocks(batches, parts: int):
    """Blocks of vectors with a tree for each part position."""

    def block(rows):
        table = pa.Table.from_batches(rows)
        x = np.stack(table.column("embedding").to_numpy()).astype(np.float64) * SCALE
        x = np.floor(x)
        if np.abs(x).max() >= _LARGEST:
            raise ValueError(f"vector components of {_LARGEST // SCALE} and more are not supported")
        x = x.astype(np.int64)
        trees = [tuple(a.tobytes() for a in metric_tree(part)) for part in np.split(x, parts, axis=1)]
        row = {"vec_ids": table.column("vec_id").to_pylist(), "labels": table.column("label").to_pylist(), "points": x.astype("<i4").tobytes()}
        return pa.RecordBatch.from_pylist([row | {"trees": [{"balls": b, "order": o} for b, o in trees]}], _BLOCK_SCHEMA)

    waiting, size = [], 0
    for batch in batches:
        for i in range(0, len(batch), _BLOCK):
            waiting.append(batch.slice(i, _BLOCK))
            size += len(waiting[-1])
            if size >= _BLOCK:
                yield block(waiting)
                waiting, size = [], 0
    if size:
        yield block(waiting)


_BLOCK_SCHEMA = pa.schema(
    [
        ("vec_ids", pa.list_(pa.int64())),
        ("labels", pa.list_(pa.int64())),
        ("points", pa.binary()),
        ("trees", pa.list_(pa.struct([("balls", pa.binary()), ("order", pa.binary())]))),
    ]
)


def _blocks(batches, codebooks: np.ndarray):
    """Each block's row with (balls, order, points in that order, codebook) of every part position."""
    parts, _, width = codebooks.shape
    for batch in batches:
        for row in batch.to_pylist():
            points = np.frombuffer(row["points"], "<i4").reshape(-1, parts * width).astype(np.int64)
            trees = []
            for tree, part, entries in zip(row["trees"], np.split(points, parts, axis=1), codebooks):
                order = np.frombuffer(tree["order"], "<i8")
                trees.append((np.frombuffer(tree["balls"], _ball_type(width)), order, part[order], entries))
            yield row, trees


def _next_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry replaced by the rounded-down mean of the parts nearest to it; unused ones stay."""

    def totals(batches):
        parts, entries, width = codebooks.shape
        for _, trees in _blocks(batches, codebooks):
            found = np.zeros((parts, entries, width + 1), np.int64)  # sums, then the number of parts
            for into, (balls, _, points, book) in zip(found, trees):
                for ball, owner in owners(balls, points, book):
                    if isinstance(owner, int):
                        into[owner, :width] += ball["total"]
                        into[owner, width] += ball["count"]
                    else:
                        np.add.at(into[:, :width], owner, points[ball["begin"] : ball["begin"] + ball["count"]])
                        into[:, width] += np.bincount(owner, minlength=entries)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(found.size, dtype=np.int32)), pa.array(found.ravel())], ["place", "total"])

    sums = blocks.mapInArrow(totals, "place int, total long").groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    parts, entries, width = codebooks.shape
    found = np.zeros(parts * entries * (width + 1), object)
    for r in sums.collect():  # one row for each component of the codebooks
        found[r.place] = int(r.total)
    found = found.reshape(parts, entries, width + 1)
    count = found[..., width:]
    return np.where(count > 0, found[..., :width] // np.where(count > 0, count, 1), codebooks).astype(np.int64)


def _coded(batches, codebooks: np.ndarray):
    """Code and error of every vector."""
    for row, trees in _blocks(batches, codebooks):
        codes, error = np.empty((len(row["vec_ids"]), len(trees)), np.uint8), np.zeros(len(row["vec_ids"]), np.int64)
        for i, (balls, order, points, book) in enumerate(trees):
            nearest = np.empty(len(order), np.int64)
            for ball, owner in owners(balls, points, book):
                nearest[ball["begin"] : ball["begin"] + ball["count"]] = owner
            codes[order, i] = nearest
            error[order] += ((points - book[nearest]) ** 2).sum(axis=1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(row["vec_ids"], pa.int64()), pa.array(row["labels"], pa.int64()), pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error)],
            ["vec_id", "label", "code", "error"],
        )


def compressed(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vec_id, embedding, label``, and the codebooks (parts x entries x width of a part).

    Returns ``vec_id, label, code, error``: two hexadecimal digits for each
    part's entry, and the squared distance from the vector in integers of
    ``1 / SCALE``.  The codebooks begin with the vectors of the smallest ids;
    of repeated ids those with the smallest vectors come first, and null ids
    come last.  With fewer vectors there are fewer entries.  Vectors that are
    null or hold a null or a number that is not finite are left out, as are
    those of another length than the first one, which ``parts`` must divide.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    spark = vectors.sparkSession
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("long").alias("label")).where(
        F.col("embedding").isNotNull()
        & (F.size("embedding") > 0)
        & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    )
    in_order = [F.asc_nulls_last("vec_id"), "embedding"]
    if not (first := kept.orderBy(*in_order).limit(1).collect()):
        return spark.createDataFrame([], "vec_id long, label long, code string, error long"), np.zeros((parts, 0, 0), np.int64)
    length = len(first[0].embedding)
    if length % parts:
        raise ValueError(f"vectors of length {length} cannot be cut into {parts} equal parts")
    kept = kept.where(F.size("embedding") == length)
    seeds = np.array([r.embedding for r in kept.orderBy(*in_order).limit(entries).collect()])
    codebooks = np.stack(np.split(np.floor(seeds * SCALE).astype(np.int64), parts, axis=1))
    blocks = written(kept.mapInArrow(lambda batches: _as_blocks(batches, parts), _BLOCKS), "vector-blocks")
    for _ in range(rounds):
        codebooks = _next_codebooks(blocks, codebooks)
    return blocks.mapInArrow(lambda batches: _coded(batches, codebooks), "vec_id long, label long, code string, error long"), codebooks


def compressed_embeddings(spark, folder: str) -> DataFrame:
    """Code and error of every embedding, the error summed over its label, and a digest of the codebooks."""
    codes, codebooks = compressed(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
    codes = written(codes, "vector-codes")
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
