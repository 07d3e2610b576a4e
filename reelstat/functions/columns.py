"""Column expressions: star validity, time features, hashing, null-safe keys.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten valid star values: half steps from 0.5 to 5.0.
STAR_VALUES = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# A release year is the first white-space character (any Unicode white space,
# non-breaking space included, hence (?U)) followed by "(YYYY)" in the title.
RELEASE_YEAR_PATTERN = r"(?U)\s\(([0-9]{4})\)"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_rating(rating="rating") -> Column:
    """True when the rating is one of the ten star values, false otherwise."""
    return F.coalesce(col_of(rating).isin(STAR_VALUES), F.lit(False))


def valid_rating_filter(rating="rating") -> Column:
    """``rating IN (star values)`` for row filters: null drops the row, and the
    bare IN predicate is pushed into the parquet scan."""
    return col_of(rating).isin(STAR_VALUES)


def utc_date(epoch_seconds="ts") -> Column:
    """Calendar date (UTC) of epoch seconds, independent of the session zone.

    Null outside the years 1 to 9999, e.g. for a time sent in microseconds.
    """
    days = F.floor(col_of(epoch_seconds) / F.lit(86400))
    return F.date_from_unix_date(F.when(days.between(-719_162, 2_932_896), days).cast("int"))


def utc_year(epoch_seconds="ts") -> Column:
    """Calendar year (UTC) of epoch seconds."""
    return F.year(utc_date(epoch_seconds))


def release_year(title="title") -> Column:
    """Release year from a title such as ``Heat (1995)``; null when absent.

    The first match wins (``A (1950) B (1990)`` gives 1950); ``(1999/2000)``
    does not match.
    """
    digits = F.regexp_extract(col_of(title), RELEASE_YEAR_PATTERN, 1)
    return F.when(digits != "", digits.cast("int"))


def hash_hex(seed, *cols) -> Column:
    """Lower-case hex md5 of ``'seed|c1|c2...'`` with decimal numbers.

    The same text gives the same hash in any engine, so random-looking but
    repeatable orders (splits, samples) can be checked exactly.
    """
    parts = [F.lit(str(seed))] + [col_of(c).cast("string") for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def null_safe_join_cond(left, right, keys) -> Column:
    """Equality on all keys where null matches null (a null key is a group)."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
