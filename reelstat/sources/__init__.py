"""Readers for the rating tables."""

from reelstat.sources.tables import (
    MOVIE_LINES_SCHEMA,
    MOVIES_SCHEMA,
    RATING_LINES_SCHEMA,
    RATINGS_SCHEMA,
    SCORE_REQUESTS_SCHEMA,
    load_table,
)
from reelstat.sources.dat import import_exports, read_movies_dat, read_ratings_dat

__all__ = [
    "MOVIE_LINES_SCHEMA", "MOVIES_SCHEMA", "RATING_LINES_SCHEMA", "RATINGS_SCHEMA",
    "SCORE_REQUESTS_SCHEMA", "import_exports", "load_table", "read_movies_dat", "read_ratings_dat",
]
