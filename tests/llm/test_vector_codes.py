"""Vector codes against assigning every vector to every codebook entry."""

import numpy as np

from boxscore.llm import vector_codes

KIND = "vec_id long, embedding array<float>, label int, error string"


def brute_force(x, entries, rounds, parts):
    """Codebooks, codes and errors of integer vectors in the order of their ids."""
    parts = np.split(x, parts, axis=1)
    books = [p[:entries].copy() for p in parts]
    for last in [False] * rounds + [True]:
        codes, error = [], 0
        for i, p in enumerate(parts):
            away = ((p[:, None] - books[i]) ** 2).sum(axis=2)
            code = away.argmin(axis=1)
            codes.append(code)
            error = error + away.min(axis=1)
            if not last:
                for e in np.unique(code):
                    books[i][e] = np.floor_divide(p[code == e].sum(axis=0), (code == e).sum())
    return np.array(books), np.array(codes).T, error


def check(spark, x, **options):
    rows = [(i, v.tolist(), int(i % 3) if i % 4 else None, "x") for i, v in enumerate(x)]
    codes, books = vector_codes.compressed(spark.createDataFrame(rows, KIND).repartition(4), **options)
    settings = {"entries": 16, "rounds": 6, "parts": 8} | options
    want_books, want_codes, want_error = brute_force(np.floor(x.astype(np.float64) * 4096).astype(np.int64), **settings)
    assert (books == want_books).all()
    got = codes.orderBy("vec_id").collect()
    assert [bytes.fromhex(r.code) for r in got] == [bytes(c.tolist()) for c in want_codes]
    assert [r.error for r in got] == want_error.tolist()


def test_codes_equal_brute_force(spark):
    random = np.random.default_rng(4)
    groups = random.normal(0, 0.2, (12, 32))
    check(spark, (groups[random.integers(0, 12, 3000)] + random.normal(0, 0.05, (3000, 32))).astype(np.float32))
    # Few different values: many ties and repeated vectors, also among the first entries.
    check(spark, (random.integers(-2, 3, (2000, 16)) / 4096).astype(np.float32))
    check(spark, np.ones((300, 8), np.float32))
    check(spark, random.normal(0, 1, (9, 8)).astype(np.float32), entries=4, rounds=2, parts=2)
    check(spark, random.normal(0, 1, (5, 8)).astype(np.float32))


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [1.0] * 8, 1, ""), (2, None, 1, ""), (3, [float("nan")] * 8, 1, ""), (4, [None] * 8, 1, ""), (5, [float("-inf")] * 8, 1, "")]
    rows += [(6, [], 1, ""), (7, [1.0] * 16, 1, ""), (1, [2.0] * 8, None, ""), (None, [0.0] * 8, None, "")]
    codes, books = vector_codes.compressed(spark.createDataFrame(rows, KIND))
    assert sorted((r.vec_id or 0, r.code, r.error) for r in codes.collect()) == [(0, "02" * 8, 0), (1, "00" * 8, 0), (1, "01" * 8, 0)]
    assert books[:, :, 0].tolist() == [[4096, 8192, 0]] * 8
    none, _ = vector_codes.compressed(spark.createDataFrame([], KIND))
    assert none.count() == 0
