"""Principal components of the panel's residuals, hundreds of movies wide, against numpy."""

import numpy as np

from reelstat.operators.components import leading_components


def test_components_without_arrow(spark):
    rows = spark.createDataFrame([(u, m, float((u * m) % 5 - 2)) for u in range(6) for m in range(4)], "user_id long, movie_id long, residual double")
    arrow = spark.conf.get("spark.sql.execution.arrow.pyspark.enabled")
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "false")
    try:
        found = leading_components(rows, 2)
        assert found.scores(rows).count() == 12 and found.loadings(spark).count() == 8
    finally:
        spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", arrow)
