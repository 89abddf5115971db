"""Small document tables made up for the tests."""

from __future__ import annotations

import numpy as np

LONG = " ".join(f"word{i % 997} and{i}" for i in range(6000))
#: Nulls, empty and very long texts, repeated and nearly equal ones, odd white space.
TEXTS = [
    "One two three four five six seven eight nine ten, eleven twelve.",
    None,
    "",
    " \n\t ",
    LONG,
    LONG + " end",
    "One two three four five six seven eight nine ten, eleven twelve.",
    "a\n\n b  c \n",
    "été naïve 日本 語   it's <|endoftext|>",
    "x" * 3000,
    "short",
    "Short",
    "def f(x):\n\treturn x\n\n\tİ, \xa0end.\n",
]


def prose(seed: int, words: int) -> str:
    """Words in random order, without repeated passages."""
    return " ".join(f"word{x}" for x in np.random.default_rng(seed).integers(0, 900, words))


def documents(spark, texts=TEXTS):
    """A documents table with columns that operators may also use inside."""
    rows = [(i * 3, t, None if i % 5 == 0 else "en", "s" if i % 2 else None, 1, "x", 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long, start string, run int").repartition(3)
