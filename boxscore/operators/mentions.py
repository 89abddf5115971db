"""Which players chat messages are about.

A name is found by its words.  A message is cut into words (letters and
digits) and the gaps between them; a name that occurs with no letter or digit
at its edges begins and ends with whole words, and what lies between them must
agree exactly.  So names and messages meet in an equi-join on that stretch of
text, and no message is ever compared with every name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxscore.functions.text import normalized_name
from boxscore.operators.conversations import chat_turns_dedupe
from boxscore.sources.storage import work_dir

_WORD = r"[\p{L}\p{N}]+"


def _stretches(message: Column, n: int) -> Column:
    """Every stretch of ``n`` words of a message, with the gaps on both sides."""
    words, gaps = message["words"], message["gaps"]

    def stretch(i: Column) -> Column:
        parts = [F.get(words, i)]
        for j in range(1, n):
            parts += [F.get(gaps, i + j), F.get(words, i + j)]
        return F.struct(
            F.concat(*parts).alias("core"),
            F.get(gaps, i).alias("before"),
            F.get(gaps, i + n).alias("after"),
            (i == 0).alias("first"),
            (i + n == F.size(words)).alias("last"),
        )

    return F.when(F.size(words) >= n, F.transform(F.sequence(F.lit(0), F.size(words) - n), stretch))


def player_mentions(turns: DataFrame, names: DataFrame) -> DataFrame:
    """The players that each user message mentions: ``player, conv_id, turn, user_id``, once for each message.

    ``names`` has one column ``name``; names that differ in case, surrounding
    white space or a trailing ``*`` are one player, given in lower case.  Case
    does not matter, accents and inner spaces do.  A name counts wherever it
    occurs without a letter or digit beside it, also inside a longer name.
    Names without any letter or digit are not looked for.
    """
    work_dir(names.sparkSession)  # registers a checkpoint folder where none is set
    parts = names.select(normalized_name("name").alias("player")).distinct().select(
        "player", F.split("player", _WORD, -1).alias("gaps"), F.regexp_count("player", F.lit(_WORD)).alias("n")
    ).filter(F.col("n") > 0).checkpoint()
    lead, tail = F.get("gaps", F.lit(0)), F.get("gaps", F.col("n"))
    core = F.substring("player", F.length(lead) + 1, F.length("player") - F.length(lead) - F.length(tail))
    known = parts.select("player", core.alias("core"), lead.alias("lead"), tail.alias("tail"))
    lengths = sorted(r.n for r in parts.select("n").distinct().collect())  # a few numbers of words

    text = F.lower("text")
    cut = F.struct(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)).alias("words"), F.split(text, _WORD, -1).alias("gaps"))
    # An array of one element binds the cut text, so that it is made once for a message.
    stretches = F.transform(F.array(cut), lambda message: F.flatten(F.array_compact(F.array(*[_stretches(message, n) for n in lengths or [1]]))))[0]
    messages = chat_turns_dedupe(turns).filter((F.col("role") == "user") & F.col("text").isNotNull())
    found = messages.select("conv_id", "turn", "user_id", F.explode(stretches).alias("s")).select("conv_id", "turn", "user_id", "s.*")
    # A gap that the name's own signs fill up to the next word leaves that word at the name's edge.
    edges = (
        F.col("before").endswith(F.col("lead"))
        & (F.col("first") | (F.length("before") > F.length("lead")))
        & F.col("after").startswith(F.col("tail"))
        & (F.col("last") | (F.length("after") > F.length("tail")))
    )
    return found.join(known, "core").filter(edges).select("player", "conv_id", "turn", "user_id").distinct()


def mention_counts(mentions: DataFrame) -> DataFrame:
    """Messages, conversations and users that mention each player."""
    return mentions.groupBy("player").agg(
        F.count("*").alias("messages"), F.countDistinct("conv_id").alias("conversations"), F.countDistinct("user_id").alias("users")
    )
