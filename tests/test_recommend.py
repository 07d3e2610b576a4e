"""Similar movies, recommendations and the neighbour model against SQL and brute force."""

import numpy as np
import pytest
from reelstat.operators import cleaning


def test_far_times(spark):
    """A time sent in nanoseconds neither stops the cleaning nor loses to an earlier one."""
    rows = [(1, 1, 4.0, 1_700_000_000_000_000_000), (1, 1, 3.0, 1_700_000_000), (1, 2, 2.0, -9_000_000_000_000_000_000),
            (1, 2, 2.5, -5), (1, 3, 1.0, -2**63), (1, 3, 1.5, -2**63), (1, 4, 5.0, 2**63 - 1)]
    got = cleaning.current_ratings(spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long")).collect()
    assert sorted((r.movie_id, r.rating, r.ts) for r in got) == [
        (1, 4.0, 1_700_000_000_000_000_000), (2, 2.5, -5), (3, 1.5, -2**63), (4, 5.0, 2**63 - 1)]
