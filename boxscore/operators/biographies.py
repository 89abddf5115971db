"""Careers per biography: season lines are given to the one namesake who was active then.

All lines of a name and season fit the same biographies.  So biographies and
lines are reduced to one row for each name and season, and a running count
over the seasons (one more where a career begins, one less after it ends) tells
how many biographies fit.  Where it is one, a running exclusive-or of the
biographies' keys is that one's key.  No line is paired with a biography.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from boxscore.functions.text import bare_name

CAREER_MEANS = {"ppg": "pts", "rpg": "trb", "apg": "ast", "per": "per", "win_shares": "ws"}
_OPEN = -(1 << 31)  # before every season


def _keyed(bios: DataFrame) -> DataFrame:
    """Distinct biographies with their comparable name and a key over all columns, NULLs included."""
    distinct = bios.distinct()
    values = [v for c in bios.columns for v in (F.col(c).isNull(), F.col(c))]
    return distinct.withColumns({"_name": bare_name("name"), "_bio": F.xxhash64(*values)})


def fitting_biographies(current: DataFrame, bios: DataFrame) -> DataFrame:
    """``_name, season, fitting, _bio``: how many biographies fit the lines of a name and season, and the key if it is one.

    A biography fits from ``year_start`` to ``year_end``; a NULL bound is open.
    """
    careers = _keyed(bios).filter(F.coalesce(F.col("year_start") <= F.col("year_end"), F.lit(True)))
    begins = careers.select("_name", F.coalesce(F.col("year_start").cast("long"), F.lit(_OPEN)).alias("season"), F.lit(1).alias("change"), "_bio")
    ends = careers.filter(F.col("year_end").isNotNull()).select("_name", (F.col("year_end").cast("long") + 1).alias("season"), F.lit(-1).alias("change"), "_bio")
    changes = begins.unionByName(ends).groupBy("_name", "season").agg(
        F.sum("change").alias("change"), F.bit_xor("_bio").alias("_bio"), F.lit(False).alias("_lines")
    )
    seasons = current.select(bare_name("player").alias("_name"), F.col("season").cast("long").alias("season")).distinct()
    seasons = seasons.select("*", F.lit(0).cast("long").alias("change"), F.lit(0).cast("long").alias("_bio"), F.lit(True).alias("_lines"))
    so_far = W.partitionBy("_name").orderBy("season")  # with all rows of the same season
    running = changes.unionByName(seasons).select(
        "_name", "season", "_lines", F.sum("change").over(so_far).alias("fitting"), F.bit_xor("_bio").over(so_far).alias("_bio")
    )
    return running.filter("_lines").select("_name", F.col("season").cast("int").alias("season"), "fitting", F.when(F.col("fitting") == 1, F.col("_bio")).alias("_bio"))


def unassigned_lines(current: DataFrame, fitting: DataFrame) -> DataFrame:
    """The current lines that fit no biography or several, with the ``reason``."""
    others = fitting.filter("fitting != 1").select("_name", "season", "fitting")
    named = current.withColumn("_name", bare_name("player"))
    reason = F.when(F.col("fitting") == 0, F.lit("no biography fits")).otherwise(F.lit("several biographies fit"))
    return named.join(others, ["_name", "season"]).select(*current.columns, reason.alias("reason"))


def careers_by_biography(current: DataFrame, bios: DataFrame, fitting: DataFrame) -> DataFrame:
    """Every distinct biography with the career means of the lines that fit it alone.

    Adds ``lines``, ``seasons`` and the unrounded means of
    :data:`CAREER_MEANS`, which skip NULLs.  Biographies without lines have 0
    lines and NULL means.
    """
    stats = CAREER_MEANS.values()
    yearly = current.groupBy(bare_name("player").alias("_name"), "season").agg(
        F.count("*").alias("lines"), *[F.sum(c).alias(f"sum_{c}") for c in stats], *[F.count(c).alias(f"n_{c}") for c in stats]
    )
    careers = yearly.join(fitting.filter("fitting = 1"), ["_name", "season"]).groupBy("_name", "_bio").agg(
        F.sum("lines").alias("lines"),
        F.count("*").alias("seasons"),
        *[F.try_divide(F.sum(f"sum_{c}"), F.sum(f"n_{c}")).alias(mean) for mean, c in CAREER_MEANS.items()],
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lines", "seasons")]
    return _keyed(bios).join(careers, ["_name", "_bio"], "left").select(*bios.columns, *counts, *CAREER_MEANS)
