"""Streaming jobs end in the same state as their batch definitions.

Each test splits a source table into several delivery files, streams the
first part, stops, delivers the rest and resumes from the same checkpoint.
Rows arrive out of order: the files are cut from a shuffled copy.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from boxscore.operators.conversations import conversation_window
from boxscore.operators.evaluation import eval_case_scores
from boxscore.plans.jobs import read_current_table
from boxscore.plans.reference_sql import SEASON_LEADERS_STREAM_SQL
from boxscore.sources.tables import current_lines, read_table
from boxscore.streaming import changes, evaluation, leaders, memory, seasons
from boxscore.streaming.sources import read_stream
from tests.conftest import data_dir, duck_for
from tests.helpers import assert_same_rows


def _deliveries(folder: str, table: str, parts: int) -> tuple[str, list]:
    """Shuffled slices of ``table`` as Arrow tables, and an empty delivery folder."""
    t = pq.read_table(f"{folder}/{table}.parquet")
    order = list(range(t.num_rows))
    order = order[1::2][::-1] + order[0::2]
    t = t.take(order)
    size = -(-t.num_rows // parts)
    slices = [t.slice(i * size, size) for i in range(parts)]
    return tempfile.mkdtemp(prefix=f"{table}-in-"), slices


def _deliver(inbox: str, slices, start: int, stop: int) -> None:
    for i in range(start, stop):
        pq.write_table(slices[i], os.path.join(inbox, f"part-{i:03d}.parquet"))


def _run_twice(spark, table, parts, start_query):
    folder = data_dir("odd")
    inbox, slices = _deliveries(folder, table, parts)
    _deliver(inbox, slices, 0, parts // 2)
    stream = read_stream(spark, inbox, table, max_files_per_trigger=1)
    start_query(stream).awaitTermination()
    _deliver(inbox, slices, parts // 2, parts)
    stream = read_stream(spark, inbox, table, max_files_per_trigger=1)
    start_query(stream).awaitTermination()
    return folder


@pytest.fixture
def out():
    return tempfile.mkdtemp(prefix="stream-out-")


def test_corrections_stream_equals_current_lines(spark, out):
    folder = _run_twice(
        spark, "season_lines", 6,
        lambda s: seasons.start_corrections(s, f"{out}/table", f"{out}/chk"),
    )
    got = read_current_table(spark, f"{out}/table")
    want = read_table(spark, folder, "season_lines")
    from boxscore.sources.tables import latest_per_row_id

    want = latest_per_row_id(want)
    assert_same_rows(got.select(*want.columns).collect(), [tuple(r) for r in want.collect()], want.columns)


def test_career_stats_stream_equals_batch_means(spark, out):
    folder = _run_twice(
        spark, "season_lines", 6,
        lambda s: seasons.start_career_stats(s, f"{out}/sums", f"{out}/chk"),
    )
    got = seasons.read_career_stats(spark, f"{out}/sums")
    want = seasons.career_means(current_lines(read_table(spark, folder, "season_lines")))
    assert_same_rows(got.select(*want.columns).collect(), [tuple(r) for r in want.collect()], want.columns)


def _stop_once(monkeypatch, module, call: int, written: bool):
    """Fail at one ``call`` of ``module``'s appends as if the job had been stopped, before or after it has ``written``."""
    append, calls = module.append_batch, []

    def stopped(*args):
        calls.append(args)
        if len(calls) != call or written:
            append(*args)
        if len(calls) == call:
            raise RuntimeError("stopped")

    monkeypatch.setattr(module, "append_batch", stopped)


_FIRST = {"row_id": 1, "season": 2000, "player": "Old Name", "pts": 10.0, "ingested_at": dt.datetime(2020, 1, 1)}
_RENAMED = _FIRST | {"player": "New Name", "ingested_at": dt.datetime(2020, 1, 2)}


def _write_lines(inbox: str, name: str, rows: list[dict]) -> None:
    """Deliver made-up season lines with the columns that ``rows`` use."""
    kinds = {"row_id": pa.int64(), "season": pa.int32(), "player": pa.string(), "team": pa.string(), "pts": pa.float64(), "ingested_at": pa.timestamp("us", "UTC")}
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(kinds)), os.path.join(inbox, f"{name}.parquet"))


@pytest.mark.parametrize("written", [False, True])
def test_career_stats_stream_survives_a_stop(spark, out, monkeypatch, written):
    """The second delivery renames a player; the job stops before or after it has written the change."""
    inbox = tempfile.mkdtemp(prefix="renamed-in-")
    start = lambda: seasons.start_career_stats(
        read_stream(spark, inbox, "season_lines"), f"{out}/sums", f"{out}/chk"
    ).awaitTermination()
    means = lambda: [(r.player, r.seasons, r.ppg) for r in seasons.read_career_stats(spark, f"{out}/sums").collect()]
    _stop_once(monkeypatch, seasons, call=2, written=written)
    _write_lines(inbox, "first", [_FIRST])
    start()
    assert means() == [("Old Name", 1, 10.0)]
    _write_lines(inbox, "second", [_RENAMED])
    with pytest.raises(StreamingQueryException):
        start()
    start()
    assert means() == [("New Name", 1, 10.0)]


def test_lines_with_distant_row_ids_share_state_entries(spark, out, monkeypatch):
    monkeypatch.setattr(changes, "ENTRIES", 4)
    inbox = tempfile.mkdtemp(prefix="distant-in-")
    _write_lines(inbox, "first", [_FIRST | {"row_id": i * 10**9, "player": f"Player {i}"} for i in range(50)])
    query = seasons.start_career_stats(read_stream(spark, inbox, "season_lines"), f"{out}/sums", f"{out}/chk")
    query.awaitTermination()
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) <= 4
    assert seasons.read_career_stats(spark, f"{out}/sums").count() == 50


def test_career_stats_stream_writes_only_what_a_batch_changes(spark, out):
    inbox = tempfile.mkdtemp(prefix="small-in-")
    start = lambda: seasons.start_career_stats(
        read_stream(spark, inbox, "season_lines"), f"{out}/sums", f"{out}/chk"
    ).awaitTermination()
    _write_lines(inbox, "first", [_FIRST | {"row_id": i, "player": f"Player {i}"} for i in range(300)])
    start()
    corrected = _FIRST | {"row_id": 7, "player": "Player 7", "pts": 12.0, "ingested_at": dt.datetime(2020, 1, 2)}
    _write_lines(inbox, "second", [corrected, _FIRST | {"row_id": 8, "player": "Player 8"}])
    start()
    second = spark.read.parquet(f"{out}/sums").filter("_batch = 1").collect()
    assert [(r.player, r["lines"], r.pts_sum, r.pts_n) for r in second] == [("Player 7", 0, 2.0, 0)]  # 8 is a copy
    assert seasons.read_career_stats(spark, f"{out}/sums").filter("player = 'Player 7'").first().ppg == 12.0


def test_leaders_stream_equals_batch_report(spark, out):
    """The smallest reserve, so that corrections to leaders need lines from below it."""
    bios = read_table(spark, data_dir("odd"), "player_bios")
    folder = _run_twice(
        spark, "season_lines", 4,
        lambda s: leaders.start_leaders(s, bios, f"{out}/changes", f"{out}/leaders", f"{out}/chk", reserve=10),
    )
    got = leaders.read_leaders(spark, f"{out}/leaders")
    assert_same_rows(got.collect(), duck_for(folder).execute(SEASON_LEADERS_STREAM_SQL).fetchall(), got.columns)


def test_leaders_stream_refills_and_survives_a_stop(spark, out, monkeypatch):
    """Leaders are blanked, renamed and moved to another season; the job stops after writing one of the changes."""
    inbox = tempfile.mkdtemp(prefix="leaders-in-")
    bios = spark.createDataFrame([(f"Player {i:02}", "G-F" if i % 2 else "G") for i in range(30)], "name string, position string")
    start = lambda: leaders.start_leaders(
        read_stream(spark, inbox, "season_lines"), bios, f"{out}/changes", f"{out}/leaders", f"{out}/chk", reserve=10
    ).awaitTermination()

    def board(season, position):
        rows = leaders.read_leaders(spark, f"{out}/leaders").filter(f"season = {season} and position = '{position}'")
        return [int(r.player[-2:]) for r in rows.orderBy("rank").collect()]

    lines = [_FIRST | {"row_id": i, "player": f"Player {i:02}", "pts": 30.0 - i} for i in range(30)]
    newer = {"ingested_at": dt.datetime(2020, 1, 2)}
    _write_lines(inbox, "first", lines)
    start()
    assert board(2000, "G") == list(range(10)) and board(2000, "F") == list(range(1, 21, 2))
    changed = [lines[0] | {"pts": None}, lines[1] | {"player": "Nobody"}, lines[2] | {"season": 2001}, lines[25] | {"pts": 40.0}]
    _write_lines(inbox, "second", [line | newer for line in changed])
    _stop_once(monkeypatch, leaders, call=1, written=True)
    with pytest.raises(StreamingQueryException):
        start()
    start()
    assert board(2000, "G") == [25, *range(3, 12)] and board(2000, "F") == [25, *range(3, 21, 2)]
    assert board(2001, "G") == [2]
    _write_lines(inbox, "third", [lines[2] | {"ingested_at": dt.datetime(2020, 1, 3)}])
    start()
    assert board(2000, "G") == [25, *range(2, 11)] and board(2001, "G") == []


def test_memory_stream_survives_a_stop_after_its_write(spark, out, monkeypatch):
    folder = data_dir("odd")
    inbox, slices = _deliveries(folder, "chat_turns", 2)
    _deliver(inbox, slices, 0, 2)
    _stop_once(monkeypatch, memory, call=1, written=True)
    start = lambda: memory.start_memory(read_stream(spark, inbox, "chat_turns"), f"{out}/table", f"{out}/chk", k=3)
    with pytest.raises(StreamingQueryException):
        start().awaitTermination()
    start().awaitTermination()
    want = conversation_window(read_table(spark, folder, "chat_turns"), k=3)
    got = memory.read_memory(spark, f"{out}/table").select(*want.columns)
    assert_same_rows(got.collect(), [tuple(r) for r in want.collect()], want.columns)


def test_memory_stream_equals_conversation_window(spark, out):
    folder = _run_twice(
        spark, "chat_turns", 5,
        lambda s: memory.start_memory(s, f"{out}/table", f"{out}/chk", k=3),
    )
    got = memory.read_memory(spark, f"{out}/table")
    want = conversation_window(read_table(spark, folder, "chat_turns"), k=3)
    assert_same_rows(got.select(*want.columns).collect(), [tuple(r) for r in want.collect()], want.columns)


def test_scores_stream_equals_batch_scores(spark, out):
    folder = data_dir("odd")
    cases = read_table(spark, folder, "test_cases")
    _run_twice(
        spark, "agent_responses", 4,
        lambda s: evaluation.start_scores(s, cases, f"{out}/table", f"{out}/chk"),
    )
    got = spark.read.parquet(f"{out}/table")
    want = eval_case_scores(cases, read_table(spark, folder, "agent_responses"))
    assert_same_rows(got.select(*want.columns).collect(), [tuple(r) for r in want.collect()], want.columns)


def test_latency_stream_equals_batch_hours(spark, out):
    folder = _run_twice(
        spark, "agent_responses", 4,
        lambda s: evaluation.start_latency(s, f"{out}/table", f"{out}/chk"),
    )
    got = evaluation.read_latency(spark, f"{out}/table")
    responses = read_table(spark, folder, "agent_responses").dropDuplicates(["response_id"])
    want = evaluation.hourly_latency(responses)
    assert_same_rows(got.select(*want.columns).collect(), [tuple(r) for r in want.collect()], want.columns)
    assert got.filter(F.col("responses") <= 0).count() == 0


def test_leaders_stream_keeps_its_lines_without_python(spark, out):
    """Ten thousand lines come as one bulk load; the state holds each of them once."""
    inbox = tempfile.mkdtemp(prefix="bulk-in-")
    bios = spark.createDataFrame([("Player", "G")], "name string, position string")
    _write_lines(inbox, "first", [_FIRST | {"row_id": i * 10**9, "player": "Player", "pts": float(i)} for i in range(10_000)])
    stream = read_stream(spark, inbox, "season_lines")
    query = leaders.start_leaders(stream, bios, f"{out}/changes", f"{out}/leaders", f"{out}/chk")
    query.awaitTermination()
    states = [state for p in query.recentProgress for state in p["stateOperators"]]
    assert {state["operatorName"] for state in states} == {"stateStoreSave"}
    assert max(state["numRowsTotal"] for state in states) == 10_000
    assert [r.pts for r in leaders.read_leaders(spark, f"{out}/leaders").orderBy("rank").collect()] == [9999.0 - i for i in range(10)]
