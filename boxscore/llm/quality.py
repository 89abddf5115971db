"""Quality rules: fixed base rules, then robust multivariate outliers.

For every text, five counts are taken.  Four ratios of them, transformed so
that clean texts of any length spread alike, make its statistic vector.  Per
language and source, the minimum covariance determinant gives a centre and a
covariance that outliers cannot pull: starting from medians, each step keeps
the three quarters of the rows that lie closest and estimates anew from them.
Texts beyond a large Mahalanobis distance are rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxscore.llm.tables import read_documents, written

_GROUP = ["lang", "source"]
#: Transformed ratios, and the spread that a feature has at least, so that constant ones reject nothing minor.
#: The square root of a count of separate signs varies by one half, whatever its mean; a passage that is found
#: twice adds 16 repeated words at once, which makes that four times as much.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.5),
    "symbols": ("sqrt(n_symbols / n_words)", 0.5),
    "repeated_lines": ("sqrt(n_dup_lines / n_words)", 1.0),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 2.0),
}
_NAMES = list(FEATURES)
_WINDOW = 8


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``.

    Words are runs of characters other than space, tab and line breaks.
    ``n_repeat_words`` counts the words that lie in a window of eight words
    found twice or more in the text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in _GROUP]
    split = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *key,
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    hashes = F.when(
        F.size("words") >= _WINDOW,
        F.transform(F.sequence(F.lit(1), F.size("words") - (_WINDOW - 1)), lambda i: F.xxhash64(F.slice("words", i, _WINDOW))),
    )
    counted = split.select(
        "doc_id",
        *_GROUP,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        hashes.alias("windows"),
    )
    # Only texts in which a window repeats need their windows in order.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    in_order = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = counted.withColumn("ordered", F.when(repeats, in_order)).drop("windows")
    equals = lambda x, j: x["h"].eqNullSafe(F.get("ordered", j)["h"])
    twice = F.filter("ordered", lambda x, j: equals(x, j + 1) | equals(x, j - 1))
    places = ordered.withColumn("places", F.array_sort(F.transform(twice, lambda x: x["i"]))).drop("ordered")
    gaps = F.zip_with(F.slice("places", 2, F.size("places")), "places", lambda b, a: F.coalesce(F.least(b - a, F.lit(_WINDOW)), F.lit(_WINDOW)))
    covered = F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)
    return places.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("places")


def _vectors(stats: DataFrame) -> DataFrame:
    """Statistic vectors around each group's medians, in units of what a text of that length varies."""
    raw = stats.where("n_words > 0").select("doc_id", *_GROUP, "n_words", *[F.expr(e).alias(c) for c, (e, _) in FEATURES.items()])
    medians = raw.groupBy(*_GROUP).agg(*[F.percentile_approx(c, 0.5, 1000).alias(f"{c}_median") for c in _NAMES])
    weight = 1 / F.sqrt(1 / F.col("n_words") + 1 / F.lit(400))
    return raw.join(written(medians, "medians"), _GROUP).select(
        "doc_id", *_GROUP, *[(weight * (F.col(c) - F.col(f"{c}_median"))).alias(c) for c in _NAMES]
    )


def _estimates(rows: DataFrame, prior_rows: int = 20) -> DataFrame:
    """Centre and whitening matrix of each group; few rows lean towards the least spreads."""
    pairs = [(a, b) for i, a in enumerate(_NAMES) for b in _NAMES[: i + 1]]
    n, k = F.col("n"), F.lit(prior_rows)
    out = rows.groupBy(*_GROUP).agg(
        F.count("*").alias("n"),
        *[F.avg(c).alias(f"{c}_mean") for c in _NAMES],
        *[F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs],
    )
    floor = {c: F.lit(spread**2) for c, (_, spread) in FEATURES.items()}
    for a, b in pairs:
        out = out.withColumn(f"{a}_{b}", F.col(f"{a}_{b}") * n / (n + k) + (floor[a] if a == b else F.lit(0.0)))
    # Cholesky factor of the covariance, then its inverse, column by column.
    total = lambda terms: reduce(Column.__add__, terms, F.lit(0.0))
    for i, a in enumerate(_NAMES):
        for j, b in enumerate(_NAMES[: i + 1]):
            rest = F.col(f"{a}_{b}") - total(F.col(f"l{i}{m}") * F.col(f"l{j}{m}") for m in range(j))
            out = out.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    for j in range(len(_NAMES)):
        for i in range(j, len(_NAMES)):
            done = total(F.col(f"l{i}{m}") * F.col(f"w{m}{j}") for m in range(j, i))
            out = out.withColumn(f"w{i}{j}", (F.lit(float(i == j)) - done) / F.col(f"l{i}{i}"))
    whitening = [f"w{i}{j}" for i in range(len(_NAMES)) for j in range(i + 1)]
    return written(out.select(*_GROUP, *[f"{c}_mean" for c in _NAMES], *whitening), "estimates")


def _distances(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance from the group's centre."""
    away = [F.col(c) - F.col(f"{c}_mean") for c in _NAMES]
    white = [reduce(Column.__add__, [F.col(f"w{i}{j}") * away[j] for j in range(i + 1)]) for i in range(len(_NAMES))]
    return vectors.join(estimates, _GROUP).select("doc_id", *_GROUP, *_NAMES, reduce(Column.__add__, [w * w for w in white]).alias("distance"))


def judged(docs: DataFrame, cutoff: float = 20.0, steps: int = 3) -> DataFrame:
    """The counts of :func:`text_statistics` with ``base_failed``, ``distance`` and ``kept``.

    A text fails the base rules with fewer than 20 words, or if more than 30
    percent of its words lie in repeated windows.  Others are rejected if
    their squared distance exceeds ``cutoff``.  Null languages and sources
    form groups of their own; texts without words have no distance.
    """
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    stats = written(text_statistics(docs).withColumn("base_failed", base_failed), "text-statistics")
    vectors = written(_vectors(stats.where("not base_failed")), "statistic-vectors")
    estimates = _estimates(vectors)
    for _ in range(steps):
        measured = _distances(vectors, estimates)
        nearest = measured.groupBy(*_GROUP).agg(F.percentile_approx("distance", 0.75, 1000).alias("limit"))
        estimates = _estimates(measured.join(written(nearest, "limits"), _GROUP).where("distance <= limit"))
    far = _distances(vectors, estimates).where(F.col("distance") > cutoff).select("doc_id", "distance")
    return stats.join(far.dropDuplicates(["doc_id"]), "doc_id", "left").withColumn("kept", ~F.col("base_failed") & F.col("distance").isNull())


def document_quality(spark, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged(read_documents(spark, folder)).select("doc_id", *counts, "base_failed", "kept")
