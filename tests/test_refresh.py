"""The nightly run, upserts with their origin, and the import of text exports."""

import datetime
import os

import duckdb
from reelstat.plans import sql
from reelstat.sources import import_exports


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_text_exports(spark, tmp_path):
    (tmp_path / "ratings.dat").write_text("1::10::4.5::100\n1::10::4.5::100\n2::11::::200\n3::12::x::300\n")
    (tmp_path / "movies.dat").write_text('10::"Quoted, Title" (1999)::Drama::Late\n11:: Blank ::\n')
    got = import_exports(spark, str(tmp_path), os.path.join(tmp_path, "tables"))
    assert rows(got) == rows(spark.createDataFrame([
        (1, 10, 4.5, 100, '"Quoted, Title" (1999)', "Drama::Late"), (1, 10, 4.5, 100, '"Quoted, Title" (1999)', "Drama::Late"),
        (2, 11, None, 200, " Blank ", None), (3, 12, None, 300, None, None)], got.schema))
