"""Season-line deliveries as a stream of changes to the current lines.

Spark's state store keeps the current version of every ``row_id``.  A newer
version takes back the stored one (``sign`` -1) and adds itself (``sign`` +1);
copies and late older versions change nothing.  Whatever can be added and
taken away, such as sums, follows these changes without reading the lines
again.  A job that knows by itself what a line was before needs only the
newest versions (:func:`newest_lines`), which Spark keeps without Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from boxscore.sources.tables import nan_to_null

#: State entries that all row_ids share by hash, however far apart they lie: a bulk load needs at most so many look-ups.
ENTRIES = 1 << 16
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Streams started in this block keep their state in RocksDB, which stateful processors need."""
    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_PROVIDER) if before is None else spark.conf.set(_PROVIDER, before)


class _NewestVersions(StatefulProcessor):
    """Holds the newest version of every row_id of one state entry."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._lines = handle.getValueState("lines", "row_ids array<bigint>, versions array<bigint>, lines array<string>")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        stored = {row_id: line for row_id, *line in zip(*self._lines.get())} if self._lines.exists() else {}
        newest = dict(stored)
        for _, row_id, version, line in rows:
            if row_id not in newest or version > newest[row_id][0]:
                newest[row_id] = [version, line]
        changed = [row_id for row_id, line in newest.items() if stored.get(row_id) is not line]
        if changed:
            versions, lines = zip(*newest.values())
            self._lines.update((list(newest), list(versions), list(lines)))
        for row_id in changed:
            if row_id in stored:
                yield Row(sign=-1, row_id=row_id, line=stored[row_id][1])
            yield Row(sign=1, row_id=row_id, line=newest[row_id][1])

    def close(self) -> None:
        pass


def _version() -> Column:
    """Orders the versions of a line; a missing time is older than all others."""
    return F.coalesce(F.unix_micros("ingested_at"), F.lit(-(2**63)))


def newest_lines(stream: DataFrame, columns: list[str]) -> DataFrame:
    """``row_id`` and ``columns`` of the current version of every line that a micro-batch delivers.

    A line that comes with copies or older versions only is there as well,
    unchanged.  NaN becomes NULL.
    """
    newest = nan_to_null(stream).groupBy("row_id").agg(F.max_by(F.struct(*columns), _version()).alias("line"))
    return newest.select("row_id", "line.*")


def line_changes(stream: DataFrame, columns: list[str]) -> DataFrame:
    """``sign, row_id`` and ``columns`` of every current line that a micro-batch adds or takes back.

    The version with the latest ``ingested_at`` is current; a missing time is
    older than all others.  NaN becomes NULL.  The state holds each line as
    one JSON text, so that it need not know the columns.
    """
    packed = T.StructType([stream.schema[c] for c in columns])
    lines = nan_to_null(stream).select(
        F.pmod(F.xxhash64("row_id"), F.lit(ENTRIES)).alias("entry"),
        "row_id",
        _version().alias("version"),
        F.to_json(F.struct(*columns)).alias("line"),
    )
    changes = lines.groupBy("entry").transformWithState(
        _NewestVersions(), "sign int, row_id bigint, line string", "Update", "None"
    )
    return changes.withColumn("line", F.from_json("line", packed)).select("sign", "row_id", "line.*")
