"""Licence notices in whole texts, by MinHash bands over overlapping windows.

Notices and texts are cut into shingles of five words.  Notices are put in
classes by length; for each class, a text is read in windows of twice that
length, each beginning half a window after the last, so that every notice lies
whole in some window.  Only windows that hold a shingle of some notice are
made; they are kept in a table, and what is joined are their numbers and band
values.  A window with a notice shares at least a fifth of their
joint shingles with it, and :data:`BANDS` bands of one MinHash value each then
retrieve it with a probability of 99.9 percent or more.  Exact containment of
the notice's shingles decides.  Where notices of several licences match the
same place, as those of the GNU family do, the one that explains most of it
names the licence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxscore.llm.license_texts import NOTICES
from boxscore.llm.tables import id_and_text, read_documents, written

BANDS = 32
_WORDS = 5


def _words(text: Column) -> Column:
    """Lower-cased words of letters, digits and inner dots."""
    return F.array_remove(F.split(F.lower(text), r"\.?[^\p{L}\p{N}.]+|\.$"), "")


def _shingles(text: Column) -> Column:
    """Hashes of all five-word shingles in text order."""
    words = _words(text)
    return F.transform(
        F.array(words),  # binds the words, so that they are made once for a text
        lambda w: F.when(
            F.size(w) >= _WORDS, F.transform(F.sequence(F.lit(1), F.size(w) - (_WORDS - 1)), lambda i: F.xxhash64(F.slice(w, i, _WORDS)))
        ),
    )[0]


def _bands(shingles: str) -> Column:
    """One MinHash value for each band."""
    least = lambda band: F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, band)))
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.struct(band.alias("band"), least(band).alias("least")))


def _offset() -> Column:
    """Where the notice begins in the window: the most frequent offset of their joint shingles, of several the first."""
    at = lambda h: F.array_position("notice", h).cast("int")
    offsets = F.array_compact(F.transform("window", lambda h, i: F.when(at(h) > 0, i + 1 - at(h))))
    often = lambda all_: F.array_max(F.transform(F.array_distinct(all_), lambda d: F.struct(F.size(F.filter(all_, lambda x: x == d)).alias("n"), (-d).alias("d"))))
    return -F.transform(F.array(offsets), often)[0]["d"]


def _explained() -> Column:
    """Shingles of the notice found at its own place, less those missing there; neighbours in the window do not count."""
    slack = F.floor(F.col("size") / 8).cast("int")
    first = F.greatest(F.col("offset") - slack, F.lit(0))
    own = F.slice("window", first + 1, F.col("offset") + F.col("size") + slack - first)
    return 2 * F.size(F.array_intersect("notice", own)) - F.col("size")


def _best_in_place(found: str) -> Column:
    """Matches without a better one of another licence over more than half of the shorter notice."""

    def beaten(m: Column, other: Column) -> Column:
        shared = F.least(m["place"] + m["size"], other["place"] + other["size"]) - F.greatest(m["place"], other["place"])
        return (other["license"] != m["license"]) & (other["explained"] > m["explained"]) & (2 * shared > F.least(m["size"], other["size"]))

    return F.filter(found, lambda m: ~F.exists(found, lambda other: beaten(m, other)))


def _windows_near(hits: Column, shingles: Column, lengths: list[int]) -> Column:
    """Windows of every class that hold a shingle of some notice."""

    def of_class(length: int) -> Column:
        own = F.transform(hits, lambda i: F.floor(i / length).cast("int"))
        places = F.array_distinct(F.concat(own, F.transform(own, lambda m: m - 1)))
        return F.transform(
            F.filter(places, lambda m: m >= 0),
            lambda m: F.struct(F.lit(length).alias("length"), (m * length).alias("first_word"), F.slice(shingles, m * length + 1, 2 * length).alias("window")),
        )

    return F.concat(*map(of_class, lengths))


def _short_notices(docs: DataFrame, notices: list[tuple[str, str]]) -> DataFrame:
    """Notices of fewer than five words, which have to occur as they are, word by word."""
    spark = docs.sparkSession
    phrases = spark.createDataFrame(notices, "license string, text string").select("license", _words(F.col("text")).alias("w"))
    short = [(r.license, r.w) for r in phrases.where("size(w) between 1 and 4").collect()]
    kind = "doc_id long, license string, containment double, first_word int"
    if not short:
        return spark.createDataFrame([], kind)
    likely = F.lower("text").rlike("|".join(sorted({rf"\Q{w[0]}\E" for _, w in short})))
    texts = id_and_text(docs).where(likely).select("doc_id", _words(F.col("text")).alias("words"))

    def place(words: list[str]) -> Column:
        agree = lambda w, i: reduce(Column.__and__, [F.get("words", i + j).eqNullSafe(F.lit(word)) for j, word in enumerate(words)])
        at = F.array_position(F.transform("words", agree), True)
        return F.when(at > 0, (at - 1).cast("int"))

    found = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(1.0).alias("containment"), place(words).alias("first_word")) for name, words in short])
    return texts.select("doc_id", F.inline(found)).where("first_word is not null")


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, containment: float = 0.8) -> DataFrame:
    """``doc_id, license, containment, first_word``: the licences that each text states.

    One row per document and licence, with its best containment and the first
    window where that was found.  Notices of fewer than five words count only
    where they occur whole; ``first_word`` is then their own place.  Texts
    without a notice, null and empty ones have no row; rows with the same
    ``doc_id`` are judged as one document.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(notices, "license string, text string").select("license", F.array_distinct(_shingles(F.col("text"))).alias("notice"))
    known = known.where("size(notice) > 0").withColumn("length", F.pow(2, F.ceil(F.log2(F.size("notice")))).cast("int"))
    rows = [(i, r.license, r.notice, r.length) for i, r in enumerate(known.collect())]  # as many as there are notices
    short = _short_notices(docs, notices)
    if not rows:
        return short
    known = spark.createDataFrame(rows, "number int, license string, notice array<long>, length int")
    any_notice = sorted({h for r in rows for h in r[2]})
    # An array of one element binds a text's shingles, so that they are made once.
    near = F.transform(
        F.array(F.coalesce(_shingles(F.col("text")), F.array().cast("array<long>"))),
        lambda s: _windows_near(F.array_compact(F.transform(s, lambda h, i: F.when(h.isin(any_notice), i))), s, sorted({r[3] for r in rows})),
    )[0]
    windows = id_and_text(docs).select("doc_id", F.explode(near).alias("w")).select(F.monotonically_increasing_id().alias("id"), "doc_id", "w.*")
    windows = written(windows, "licence-windows")
    banded = windows.select("id", "length", F.explode(_bands("window")).alias("b")).select("id", "length", "b.*")
    notice_bands = known.select("number", "length", F.explode(_bands("notice")).alias("b")).select("number", "length", "b.*")
    retrieved = banded.join(F.broadcast(notice_bands), ["length", "band", "least"]).select("id", "number").distinct()
    matches = (
        retrieved.join(windows.drop("length"), "id")
        .join(F.broadcast(known), "number")
        .withColumn("containment", F.size(F.array_intersect("notice", "window")) / F.size("notice"))
        .where(F.col("containment") >= containment)
        .withColumn("size", F.size("notice"))
        .withColumn("offset", _offset())
        .withColumn("explained", _explained())
        .withColumn("place", F.col("first_word") + F.col("offset"))
    )
    found = matches.groupBy("doc_id").agg(F.collect_set(F.struct("license", "containment", "first_word", "size", "explained", "place")).alias("found"))
    return (
        found.select("doc_id", F.inline(_best_in_place("found")))
        .select("doc_id", "license", "containment", "first_word")
        .unionByName(short)
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"), F.min_by("first_word", F.struct(-F.col("containment"), "first_word")).alias("first_word"))
    )


def stated_licenses(spark, folder: str) -> DataFrame:
    """Licences stated anywhere in any document."""
    return license_notices(read_documents(spark, folder))
