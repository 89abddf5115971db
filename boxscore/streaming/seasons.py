"""Streaming maintenance of the current season lines and career means.

Both jobs run ``foreachBatch`` over a stream of season-line deliveries.  The
stream's checkpoint records which files each micro-batch read.  A batch only
appends: the corrections job line versions, the career job changes of sums and
counts.  Readers count each row or batch once, so a batch that is replayed
after a stop changes nothing, wherever it had stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxscore.plans.jobs import upsert_season_lines
from boxscore.sources.storage import append_batch, read_latest
from boxscore.streaming.changes import line_changes, rocksdb_state


def start_corrections(
    stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Upsert every micro-batch of season-line deliveries into the current table.

    A late row older than the stored version of its ``row_id`` changes
    nothing; no row is dropped for being late.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_season_lines(batch, table_path)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def career_means(current: DataFrame) -> DataFrame:
    """Unrounded career means per player as the stream maintains them.

    Columns: player, seasons, ppg, rpg, apg, fg_pct, fg3_pct, ft_pct,
    win_shares (shooting shown x100).
    """
    return current.groupBy("player").agg(
        F.countDistinct("season").alias("seasons"),
        F.avg("pts").alias("ppg"),
        F.avg("trb").alias("rpg"),
        F.avg("ast").alias("apg"),
        (F.avg("fg_pct") * 100).alias("fg_pct"),
        (F.avg("fg3_pct") * 100).alias("fg3_pct"),
        (F.avg("ft_pct") * 100).alias("ft_pct"),
        F.avg("ws").alias("win_shares"),
    )


_MEANS = {"ppg": "pts", "rpg": "trb", "apg": "ast", "fg_pct": "fg_pct", "fg3_pct": "fg3_pct", "ft_pct": "ft_pct", "win_shares": "ws"}


def start_career_stats(
    stream: DataFrame, sums_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep per-player career means current as lines and corrections arrive.

    Each micro-batch appends what it adds to, or takes from, the sums and
    counts of each (player, season).  It reads nothing but its own rows and
    the versions that they replace, so a small batch stays cheap however many
    lines there are.  :func:`read_career_stats` adds the sums up.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        sign = F.col("sign")
        sums = batch.filter(F.col("player").isNotNull()).groupBy("player", "season").agg(
            F.sum(sign).alias("lines"),
            *[F.sum(sign * F.col(c)).alias(f"{c}_sum") for c in _MEANS.values()],
            *[F.sum(F.when(F.col(c).isNotNull(), sign)).alias(f"{c}_n") for c in _MEANS.values()],
        )
        append_batch(sums, sums_path, batch_id)

    changes = line_changes(stream, ["player", "season", *_MEANS.values()])
    writer = changes.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with rocksdb_state(stream.sparkSession):
        return writer.start()


def read_career_stats(spark: SparkSession, sums_path: str) -> DataFrame:
    """The maintained career means of all players with lines, as :func:`career_means` has them.

    A batch that was replayed after a stop counts once.  Sums of players or
    seasons whose lines were all taken back are left out.
    """
    parts = [f"{c}_{part}" for c in _MEANS.values() for part in ("sum", "n")]
    once = read_latest(spark, sums_path, ["player", "season", "_batch"])
    seasons = once.groupBy("player", "season").agg(*[F.sum(c).alias(c) for c in ["lines", *parts]]).filter("lines > 0")
    totals = seasons.groupBy("player").agg(F.count("season").alias("seasons"), *[F.sum(c).alias(c) for c in parts])
    mean = lambda c: F.when(F.col(f"{c}_n") > 0, F.col(f"{c}_sum") / F.col(f"{c}_n"))
    return totals.select(
        "player", "seasons", *[(mean(c) * 100 if c.endswith("_pct") else mean(c)).alias(name) for name, c in _MEANS.items()]
    )
