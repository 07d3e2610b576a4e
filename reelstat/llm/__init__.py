"""Preparing text, page and vector corpora for model training, as Spark jobs."""
