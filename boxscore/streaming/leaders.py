"""A live leaderboard: the leading season lines at each position in every season.

Each (season, position) keeps a reserve of more lines than are shown.  A
correction that removes a leader lets the next one move up from the reserve.
Lines below the reserve are only known to exist; when so many were taken away
that the reserve could miss one of the leaders, it is filled again from the
stored lines of that season.

A delivered line first leaves every reserve that holds its row_id and is then
placed anew, so the job needs no version but the newest one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxscore.sources.storage import append_batch, read_latest
from boxscore.streaming.changes import newest_lines, rocksdb_state

LEADERS = 10
RESERVE = 30  # lines held for each season and position
POSITIONS = ["G", "F", "C"]
_BOARD = ["season", "position"]
_SHOWN = ["player", "team", "pts", "trb", "ast", "ws"]
_LINE = ["row_id", *_SHOWN, "copies"]


def _order() -> Column:
    """Most points first, NULL last; ties by player, team (NULL first) and row_id."""
    return F.struct(F.col("pts").isNull().alias("none"), (-F.col("pts")).alias("points"), "player", "team", "row_id")


def _positions(bios: DataFrame) -> DataFrame:
    """How many biographies of each name list each position."""
    listed = F.filter(F.array(*map(F.lit, POSITIONS)), lambda p: F.contains(F.col("position"), p))
    return bios.select(F.col("name").alias("player"), F.explode(listed).alias("position")).groupBy("player", "position").agg(F.count("*").alias("copies"))


def _first(lines: DataFrame, n: int) -> DataFrame:
    """The first ``n`` lines of each board, with ``whole``: whether there are no others."""
    place = F.row_number().over(W.partitionBy(*_BOARD).orderBy(_order()))
    top = lines.withColumn("_place", place).filter(F.col("_place") <= n + 1)
    return top.withColumn("whole", F.max("_place").over(W.partitionBy(*_BOARD)) <= n).filter(F.col("_place") <= n).drop("_place")


def _stored_lines(changes: DataFrame, boards: DataFrame, positions: DataFrame) -> DataFrame:
    """All current lines of ``boards``, from the stored lines of their seasons that have not moved to another one."""
    seasons = [row.season for row in boards.select("season").distinct().collect()]  # at most one value a year
    inside = F.coalesce(F.col("season").isin(seasons), F.lit(False))
    newest = W.partitionBy("row_id").orderBy(F.desc("_batch"))
    latest = changes.filter(inside).withColumn("_v", F.row_number().over(newest)).filter("_v = 1")
    elsewhere = changes.filter(~inside).select(F.col("row_id").alias("_moved"), F.col("_batch").alias("_then"))
    current = latest.join(elsewhere, (F.col("row_id") == F.col("_moved")) & (F.col("_then") > F.col("_batch")), "left_anti")
    return current.join(positions, "player").join(boards.select(*_BOARD), _BOARD, "left_semi").select(*_BOARD, *_LINE)


def _updated(changes: DataFrame, before: DataFrame | None, positions: DataFrame, stored: DataFrame, reserve: int) -> DataFrame:
    """The new reserves of all boards that ``changes`` touch; a board without lines gets one row without figures."""
    placed = changes.filter("season is not null").join(positions, "player").select(*_BOARD, *_LINE)
    if before is None:
        return _first(placed, reserve)
    placed, before = placed.checkpoint(), before.checkpoint()
    again = before.join(changes.select("row_id"), "row_id", "left_semi").select(*_BOARD, "row_id").checkpoint()
    boards = placed.select(*_BOARD).unionByName(again.select(*_BOARD)).distinct()
    held = before.join(boards, _BOARD, "left_semi").checkpoint()
    # Below its last line a reserve that is not whole knows nothing, so new lines count only above it.
    floors = held.filter("not whole").groupBy(*_BOARD).agg(F.max(_order()).alias("floor"))
    left = held.filter("row_id is not null").join(again, [*_BOARD, "row_id"], "left_anti")
    known = (
        left.select(*_BOARD, *_LINE).unionByName(placed).join(floors, _BOARD, "left")
        .filter(F.col("floor").isNull() | (_order() <= F.col("floor")))
    )
    tops = _first(known.drop("floor"), reserve).join(floors.select(*_BOARD, F.lit(True).alias("more")), _BOARD, "left")
    tops = tops.withColumn("whole", F.col("whole") & F.col("more").isNull()).drop("more").checkpoint()
    enough = tops.groupBy(*_BOARD).agg(F.count("*").alias("n")).filter(F.col("n") >= LEADERS)
    short = floors.select(*_BOARD).join(enough, _BOARD, "left_anti").checkpoint()
    if not short.isEmpty():
        refill = _first(_stored_lines(stored, short, positions), reserve)
        tops = tops.join(short, _BOARD, "left_anti").unionByName(refill)
    return boards.join(tops, _BOARD, "left").withColumn("whole", F.coalesce("whole", F.lit(True)))


def start_leaders(
    stream: DataFrame, bios: DataFrame, changes_path: str, leaders_path: str, checkpoint: str,
    reserve: int = RESERVE, available_now: bool = True,
) -> StreamingQuery:
    """Keep the leaders of every season and position right as lines and corrections arrive.

    ``bios`` is fixed: a line takes part once for each biography of its player
    that lists the position.  Each micro-batch stores its lines by season
    and then appends the new reserves of the boards it touches.  A batch that
    is replayed after a stop starts from the reserves before it.
    """
    if reserve < LEADERS:
        raise ValueError(f"a reserve holds at least {LEADERS} lines")
    positions = _positions(bios)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        # Rows of a season lie together, and a season with very many lines is spread over several files.
        by_season = rows.hint("rebalance", "season").sortWithinPartitions("_batch", "season")
        by_season.write.mode("append").partitionBy("_batch").parquet(changes_path)
        stored = spark.read.schema(rows.schema).parquet(changes_path)
        changes = stored.filter(F.col("_batch") == batch_id).distinct()
        before = read_latest(spark, leaders_path, _BOARD, before_batch=batch_id) if batch_id else None
        append_batch(_updated(changes, before, positions, stored, reserve), leaders_path, batch_id)

    changes = newest_lines(stream, ["season", *_SHOWN])
    writer = changes.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with rocksdb_state(stream.sparkSession):
        return writer.start()


def read_leaders(spark: SparkSession, leaders_path: str) -> DataFrame:
    """``season, position, rank`` and the figures of the first ten lines of every board."""
    lines = read_latest(spark, leaders_path, _BOARD).filter("row_id is not null")
    above = W.partitionBy(*_BOARD).orderBy(_order()).rowsBetween(W.unboundedPreceding, -1)
    first = F.coalesce(F.sum("copies").over(above), F.lit(0)) + 1
    ranked = lines.withColumn("_first", first).filter(F.col("_first") <= LEADERS)
    last = F.least(F.col("_first") + F.col("copies") - 1, F.lit(LEADERS))
    return ranked.select(*_BOARD, F.explode(F.sequence(F.col("_first").cast("int"), last.cast("int"))).alias("rank"), *_SHOWN)
