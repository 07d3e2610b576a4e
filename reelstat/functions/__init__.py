"""Column expressions shared by the operators."""

from reelstat.functions.columns import (
    STAR_VALUES,
    hash_hex,
    is_valid_rating,
    null_safe_join_cond,
    release_year,
    utc_date,
    utc_year,
    valid_rating_filter,
)

__all__ = [
    "STAR_VALUES", "hash_hex", "is_valid_rating", "null_safe_join_cond",
    "release_year", "utc_date", "utc_year", "valid_rating_filter",
]
