"""reelstat: rating analytics and prediction on Spark.

Reads a rating history (user, movie, stars, time) and a movie catalogue,
cleans and enriches them, profiles their distribution, makes reproducible
hold-out splits, fits and tunes regularised additive effect models, studies
residual structure, trains matrix-factorisation models and scores them all on
one leaderboard. Every step is a DataFrame / Spark SQL / Spark ML plan.

Layout:
    sources/    readers for the parquet tables and raw ``::`` text files
    functions/  column expressions shared by the operators
    operators/  DataFrame -> DataFrame building blocks
    plans/      named analyses over a data folder, one function each
    streaming/  Structured Streaming ingest and incremental statistics
"""

__version__ = "0.1.0"
