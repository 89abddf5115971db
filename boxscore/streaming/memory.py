"""Streaming short-term memory: each conversation's last k exchanges.

State is kept per conversation with ``applyInPandasWithState``.  It holds
the (turn, is_user) list of every dialogue turn seen -- 9 bytes a turn --
and the role and text of the turns currently inside the window or still
before the first user turn.  That is enough: a late user turn only ever
pushes the window forward (the exchanges after it are renumbered up by one),
so a turn enters the window only when it arrives or when a late first user
turn gives a leading turn its first exchange.  The text of turns that have
left the window is never held.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from boxscore.functions.text import normalized_role
from boxscore.operators.conversations import MEMORY_EXCHANGES
from boxscore.sources.storage import append_batch, read_latest

MEMORY_SCHEMA = "conv_id bigint, turn bigint, role string, text string, exchange bigint"
STATE_SCHEMA = (
    "turns array<bigint>, is_user array<boolean>, "
    "win_turns array<bigint>, win_roles array<string>, win_texts array<string>"
)


def memory_window(
    turns: np.ndarray, is_user: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Exchange numbers of sorted dialogue turns and the mask of the last ``k`` exchanges."""
    exchange = np.cumsum(is_user.astype(np.int64))
    last = exchange.max() if len(exchange) else 0
    keep = (exchange > 0) & (exchange > last - k)
    return exchange, keep


def _update(k: int):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (conv_id,) = key
        if state.exists:
            turns, is_user, w_turns, w_roles, w_texts = state.get
            known = dict(zip(list(turns), list(is_user)))
            texts = {t: (r, x) for t, r, x in zip(list(w_turns), list(w_roles), list(w_texts))}
        else:
            known, texts = {}, {}
        for pdf in batches:
            for t, r, x in zip(pdf["turn"], pdf["role"], pdf["text"]):
                t = int(t)
                if t not in known:
                    known[t] = r == "user"
                    texts[t] = (r, None if pd.isna(x) else x)
        order = np.array(sorted(known), dtype=np.int64)
        users = np.array([known[t] for t in order], dtype=bool)
        exchange, keep = memory_window(order, users, k)
        win = order[keep]
        roles = [texts[int(t)][0] for t in win]
        body = [texts[int(t)][1] for t in win]
        held = order[keep | (exchange == 0)]
        state.update(
            (
                order.tolist(),
                users.tolist(),
                held.tolist(),
                [texts[int(t)][0] for t in held],
                [texts[int(t)][1] for t in held],
            )
        )
        yield pd.DataFrame(
            {
                "conv_id": np.full(len(win), conv_id, dtype=np.int64),
                "turn": win,
                "role": roles,
                "text": body,
                "exchange": exchange[keep],
            }
        )

    return update


def memory_updates(stream: DataFrame, k: int = MEMORY_EXCHANGES) -> DataFrame:
    """Per micro-batch, the full current window of every conversation that changed."""
    dialogue = stream.withColumn("role", normalized_role("role")).filter(F.col("role").isin("user", "assistant"))
    return dialogue.select("conv_id", "turn", "role", "text").groupBy("conv_id").applyInPandasWithState(
        _update(k), MEMORY_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


def start_memory(
    stream: DataFrame, table_path: str, checkpoint: str, k: int = MEMORY_EXCHANGES, available_now: bool = True
) -> StreamingQuery:
    """Maintain the memory table at ``table_path`` from a chat-turn stream.

    Each micro-batch appends the new windows of the conversations it changed.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, table_path, batch_id)

    writer = (
        memory_updates(stream, k)
        .writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_memory(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest window of every conversation."""
    return read_latest(spark, table_path, ["conv_id"])
