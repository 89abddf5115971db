"""Chat logs: de-duplication, short-term memory windows and conversation stats.

An *exchange* starts at each user message: within a conversation, in turn
order, a turn's exchange number is the count of user turns at or before it.
The assistant's short-term memory keeps the last ``k`` exchanges.  Retried
messages repeat exactly under the same (conv_id, turn) and count once; roles
are compared after trimming and lower-casing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from boxscore.functions.text import normalized_role

MEMORY_EXCHANGES = 10  # exchanges kept in short-term memory


def chat_turns_dedupe(turns: DataFrame) -> DataFrame:
    """One row per (conv_id, turn) with the role normalised.

    Columns: conv_id, turn, role, text, user_id, sent_at, logged_at.
    """
    return turns.dropDuplicates(["conv_id", "turn"]).withColumn("role", normalized_role("role"))


def _dialogue(turns: DataFrame) -> DataFrame:
    clean = chat_turns_dedupe(turns)
    return clean.filter(F.col("role").isin("user", "assistant"))


TURN_BLOCK = 1024  # turns per block when numbering very long conversations


def _blocks(d: DataFrame, block: int) -> DataFrame:
    return d.withColumn("_blk", F.floor(F.col("turn") / F.lit(block)))


def number_exchanges(dialogue: DataFrame, block: int = TURN_BLOCK) -> DataFrame:
    """Add ``exchange`` (user turns at or before each turn) and ``_last``
    (the conversation's largest exchange) to de-duplicated dialogue turns.

    A conversation is cut into blocks of ``block`` consecutive turn numbers.
    User turns are counted per block (a partial aggregation), the small table
    of block counts gives each block its offset and the conversation total,
    and the running count inside each block runs over a (conv_id, block)
    window.  A conversation holding a large share of all turns is therefore
    spread over many tasks instead of one.
    """
    d = _blocks(dialogue, block)
    user = (F.col("role") == "user").cast("bigint")
    counts = d.groupBy("conv_id", "_blk").agg(F.sum(user).alias("_n"))
    per_conv = W.partitionBy("conv_id")
    offsets = counts.select(
        "conv_id",
        "_blk",
        F.coalesce(
            F.sum("_n").over(per_conv.orderBy("_blk").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.sum("_n").over(per_conv).alias("_last"),
    )
    within = W.partitionBy("conv_id", "_blk").orderBy("turn").rowsBetween(W.unboundedPreceding, W.currentRow)
    counted = d.withColumn("_in", F.sum(user).over(within))
    return counted.join(offsets, ["conv_id", "_blk"]).select(
        *dialogue.columns, (F.col("_before") + F.col("_in")).alias("exchange"), "_last"
    )


def conversation_window(turns: DataFrame, k: int = MEMORY_EXCHANGES, block: int = TURN_BLOCK) -> DataFrame:
    """The turns of each conversation's last ``k`` exchanges.

    Columns: conv_id, turn, role, text, exchange.  System turns and turns
    before the first user turn are dropped; gaps in turn numbers are ignored.
    """
    numbered = number_exchanges(_dialogue(turns), block)
    keep = (F.col("exchange") > 0) & (F.col("exchange") > F.col("_last") - F.lit(k))
    return numbered.filter(keep).select("conv_id", "turn", "role", "text", "exchange")


def chat_history_buffer(turns: DataFrame, k: int = MEMORY_EXCHANGES) -> DataFrame:
    """Each conversation's memory as one ordered list of (turn, role, text).

    Columns: conv_id, chat_history.  The list holds at most ``k`` exchanges,
    so the per-conversation collection is bounded by the memory size.
    """
    window = conversation_window(turns, k)
    grouped = window.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("chat_history")
    )
    return grouped


def conversation_exchange_pairs(turns: DataFrame, block: int = TURN_BLOCK) -> DataFrame:
    """Each user message with the assistant message that directly follows it.

    Columns: conv_id, user_turn, assistant_turn, question, answer, seconds.
    The next turn is found with ``lead`` inside blocks of ``block`` turn
    numbers; the last turn of a block takes the first turn of the next
    non-empty block from the small per-block table, so a very long
    conversation is spread over many tasks.
    """
    d = _blocks(_dialogue(turns), block).select("conv_id", "_blk", "turn", "role", "text", "sent_at")
    w = W.partitionBy("conv_id", "_blk").orderBy("turn")
    nxt = d.select(
        "*",
        *[F.lead(c).over(w).alias(f"_n_{c}") for c in ["turn", "role", "text", "sent_at"]],
    )
    firsts = d.groupBy("conv_id", "_blk").agg(
        F.min(F.struct("turn", "role", "text", "sent_at")).alias("_first")
    )
    following = firsts.select(
        "conv_id",
        "_blk",
        F.lead("_first").over(W.partitionBy("conv_id").orderBy("_blk")).alias("_next_first"),
    )
    stitched = nxt.join(following, ["conv_id", "_blk"]).withColumn("_inside", F.col("_n_turn").isNotNull())
    stitched = stitched.withColumns(
        {
            f"_n_{c}": F.when(F.col("_inside"), F.col(f"_n_{c}")).otherwise(F.col(f"_next_first.{c}"))
            for c in ["turn", "role", "text", "sent_at"]
        }
    )
    pairs = stitched.filter((F.col("role") == "user") & (F.col("_n_role") == "assistant"))
    seconds = (F.unix_micros("_n_sent_at") - F.unix_micros("sent_at")) / F.lit(1_000_000.0)
    return pairs.select(
        "conv_id",
        F.col("turn").alias("user_turn"),
        F.col("_n_turn").alias("assistant_turn"),
        F.col("text").alias("question"),
        F.col("_n_text").alias("answer"),
        seconds.alias("seconds"),
    )


def conversation_stats(turns: DataFrame) -> DataFrame:
    """Size, duration and role mix of every conversation.

    Columns: conv_id, user_id, turns, user_turns, assistant_turns,
    system_turns, first_sent_at, last_sent_at, chars (code points of the
    non-NULL texts).
    """
    clean = chat_turns_dedupe(turns)

    def count_role(r: str):
        return F.sum((F.col("role") == r).cast("bigint")).alias(f"{r}_turns")

    return clean.groupBy("conv_id").agg(
        F.min("user_id").alias("user_id"),
        F.count("*").alias("turns"),
        count_role("user"),
        count_role("assistant"),
        count_role("system"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
        F.coalesce(F.sum(F.char_length("text")), F.lit(0)).cast("bigint").alias("chars"),
    )
