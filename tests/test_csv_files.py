"""CSV files and catalog tables with the source headers."""

from __future__ import annotations

import tempfile

from pyspark.sql import types as T

from boxscore.sources import csv_files, ingest


def _file(text: str) -> str:
    with tempfile.NamedTemporaryFile("w", suffix=".csv", delete=False, encoding="utf-8") as f:
        f.write(text)
    return f.name


SEASONS = """,PTS,Player,Tm,Year,FG%,blank,G
0,12.5, Ann "A" Lee* ,BOS,1990.0,0.5,,82.0
1,,Bo Diaz,,1991,NaN,,
2,,,,,,,
"""


def test_season_file_is_read_by_header(spark):
    got = ingest.read_source(spark, _file(SEASONS), "season_lines", "csv")
    rows = [tuple(r) for r in got.select("row_id", "season", "player", "team", "games", "pts", "fg_pct", "per").collect()]
    assert rows == [
        (0, 1990, ' Ann "A" Lee* ', "BOS", 82, 12.5, 0.5, None),
        (1, 1991, "Bo Diaz", None, None, None, None, None),
        (2, None, None, None, None, None, None, None),
    ]


def test_source_files_become_catalog_tables_with_their_contents(spark):
    types = {"Player": T.StringType(), "Year": T.IntegerType(), "FG%": T.DoubleType(), "blank": T.DoubleType()}
    name = "loaded_" + tempfile.mkdtemp(prefix="c").rsplit("/", 1)[1].lower()
    spark.sql(f"CREATE SCHEMA {name} LOCATION '{tempfile.mkdtemp(prefix='catalog-')}'")
    got = csv_files.load_source_files(spark, {"Seasons": (_file(SEASONS), types)}, name)
    assert [tuple(r) for r in got.collect()] == [
        ("Seasons", "Player", 3, 2, ' Ann "A" Lee* ', "Bo Diaz", 21, None, None),
        ("Seasons", "Year", 3, 2, None, None, None, 1990.0, 1991.0),
        ("Seasons", "FG%", 3, 1, None, None, None, 0.5, 0.5),
        ("Seasons", "blank", 3, 0, None, None, None, None, None),
    ]
    lines = csv_files.read_catalog_table(spark, f"{name}.Seasons", "season_lines")
    assert [(r.player, r.season) for r in lines.filter("season = 1991").collect()] == [("Bo Diaz", 1991)]
