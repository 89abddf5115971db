"""Names in chat messages are told by their edges."""

from __future__ import annotations

from boxscore.operators import mentions


def test_edges_signs_and_longer_names(spark):
    """Messages and names are made up for the test."""
    names = ["Al Ray", "Al Ray Jr.", " al ray* ", "D'Or", "Éa Li", "Ann-Lee X", "Bo", "*", None, "'Ty B"]
    texts = {
        0: "Is AL RAY JR. better than al ray?",
        1: "al rayx, xal ray, al  ray, al-ray",
        2: "d'or!d'or",
        3: "ea li or éa li2",
        4: "éA lI",
        5: "(ann-lee x)bo",
        6: None,
        7: "bo2 bob 2bo",
        8: "so 'ty b",
        9: "so'ty b",
        10: "",
        11: "Al Ray Jr",
    }
    rows = [(1, turn, " User", text, 7, None, None) for turn, text in texts.items()] + [(1, 99, "assistant", "bo", 7, None, None)]
    turns = spark.createDataFrame(rows + rows[:3], "conv_id long, turn long, role string, text string, user_id long, sent_at timestamp, logged_at timestamp")
    found = mentions.player_mentions(turns, spark.createDataFrame([(n,) for n in names], "name string"))
    assert {(r.turn, r.player) for r in found.collect()} == {
        (0, "al ray"), (0, "al ray jr."), (2, "d'or"), (4, "éa li"), (5, "ann-lee x"), (5, "bo"), (8, "'ty b"), (11, "al ray")
    }
    assert mentions.mention_counts(found).filter("player = 'al ray'").first()[1:] == (2, 1, 1)
    assert mentions.player_mentions(turns, spark.createDataFrame([], "name string")).count() == 0
