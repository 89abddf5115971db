"""Column helpers: rounding, substrings, normalisation and first-bio choice."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from boxscore.functions.rounding import py_round
from boxscore.functions.text import contains_ignore_case, normalized_name, normalized_role, substrings
from boxscore.sources.tables import first_bios


def test_rounding_equals_python_round(spark):
    rng = random.Random(7)
    values = [0.25, 0.35, 2.675, -0.05, -2.5, 1e-3, 22.25, 81.25, 0.0, -0.0]
    values += [rng.randint(-100000, 100000) / rng.choice([8, 40, 200, 1000, 3]) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", py_round("x", 1).alias("r1"), py_round("x", 2).alias("r2")).collect()
    for row in got:
        assert row["r1"] == round(row["x"], 1), row
        assert row["r2"] == round(row["x"], 2), row


def test_rounding_keeps_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert df.select(py_round("x", 1).alias("r")).first()["r"] is None


def test_substrings_give_one_way_containment(spark):
    df = spark.createDataFrame([("G-F",), ("C",)], "p string")
    got = {r["p"]: set(r["s"]) for r in df.select("p", substrings("p").alias("s")).collect()}
    assert got["G-F"] == {"", "G", "-", "F", "G-", "-F", "G-F"}
    assert got["C"] == {"", "C"}
    assert "F-G" not in got["G-F"]


def test_contains_ignore_case_rules(spark):
    rows = [("Ada Stone averaged 22.2 PPG", "ppg"), ("x", ""), (None, ""), ("abc", None), ("ÉCOLE", "é")]
    df = spark.createDataFrame(rows, "t string, c string")
    got = [r["m"] for r in df.select(contains_ignore_case("t", "c").alias("m")).collect()]
    assert got == [True, True, False, False, True]


def test_normalisation(spark):
    df = spark.createDataFrame([("  Ada Stone* ",), ("ADA STONE",), ("Adá Stone",), (" User",)], "n string")
    got = [r["n"] for r in df.select(normalized_name("n").alias("n")).collect()]
    assert got[:3] == ["ada stone", "ada stone", "adá stone"]
    assert df.select(normalized_role("n").alias("r")).collect()[3]["r"] == "user"


def test_first_bio_puts_nulls_last(spark):
    # Made-up biographies of one name.
    rows = [
        ("Dee Twin", None, 1992, "G", "6-1", 180, "East", None),
        ("Dee Twin", 1990, 1992, "F-G", "6-7", 220, "West", None),
        ("Dee Twin", 1990, 1992, None, "6-7", 220, "West", None),
    ]
    schema = "name string, year_start int, year_end int, position string, height string, weight int, college string, birth_date string"
    got = first_bios(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 1 and got[0]["position"] == "F-G"
