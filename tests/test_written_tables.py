"""Analyses that make lasting tables write them whole, and never over an existing one."""

import os

import pytest
from pyspark.errors import AnalysisException

from reelstat.plans import bias, history, ingest


def read(spark, folder, name):
    return spark.read.parquet(os.path.join(str(folder), f"{name}.parquet"))


def test_clean_and_dropped_rows_are_all_rows(spark, small_dir, tmp_path):
    clean = history.clean_ratings(spark, small_dir, str(tmp_path))
    dropped, columns = read(spark, tmp_path, "ratings_quarantine"), ["user_id", "movie_id", "rating", "ts"]
    raw = read(spark, small_dir, "ratings").select(columns).distinct()
    assert read(spark, tmp_path, "clean_ratings").count() == clean.count()
    assert clean.count() + dropped.count() == raw.count() == clean.select(columns).union(dropped.select(columns)).distinct().count()
    with pytest.raises(AnalysisException):
        history.clean_ratings(spark, small_dir, str(tmp_path))


def test_events_rejects_and_effects(spark, small_dir, tmp_path):
    events = ingest.ingest_rating_lines(spark, small_dir, str(tmp_path))
    rejects = read(spark, tmp_path, "rating_line_rejects")
    lines = read(spark, small_dir, "rating_lines")
    assert events.join(rejects, "line_id").count() == 0 and 0 < events.count() + rejects.count() <= lines.count()
    effects = bias.fit_effects(spark, small_dir, 4.0, str(tmp_path))
    assert sorted(map(str, read(spark, tmp_path, "effects").collect())) == sorted(map(str, effects.collect()))
    assert {r.effect for r in effects.select("effect").distinct().collect()} == {"mean", "movie", "user", "time", "genre"}
