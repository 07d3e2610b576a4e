"""Running totals over long ordered lists without sorting any list in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, lists: list[str], span: str, order: list[Column | str],
                  value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before this one in its list.

    ``lists`` names a row's list and ``span`` numbers the stretch of the list
    that the row lies in; ``order`` orders the rows of a stretch. Only single
    stretches are sorted, and the totals of the stretches, one row each, give
    the offset of every stretch. Choose spans so that a stretch fits a task.
    """
    inside = Window.partitionBy(*lists, span).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*lists).orderBy(span).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(*lists, span).agg(F.sum(value).alias("_total"))
               .select(*[F.col(c).alias(f"_{c}") for c in [*lists, span]],
                       F.coalesce(F.sum("_total").over(across), F.lit(0)).alias("_offset"))
               if lists else
               rows.groupBy(span).agg(F.sum(value).alias("_total"))
               .select(F.col(span).alias(f"_{span}"),
                       F.coalesce(F.sum("_total").over(across), F.lit(0)).alias("_offset")))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*lists, span]]
    on = same[0]
    for s in same[1:]:
        on = on & s
    return (rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(offsets, on)
            .withColumn(out, F.col("_inside") + F.col("_offset"))
            .drop("_inside", "_offset", *[f"_{c}" for c in [*lists, span]]))
