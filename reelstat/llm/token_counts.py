"""Exact token counts of a corpus for every context limit, from one length histogram."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.llm.bpe import read_spec, shared_encoder
from reelstat.llm.tables import stored

SPAN = 4096  # lengths whose running sums are made in one task


def document_lengths(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id and n_tokens of every whole text; null and empty texts have none."""
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer_file))

    def run(batches):
        encoder = shared_encoder(spec.value)
        for batch in batches:
            counts = [sum([p[2] for p in pieces])
                      for pieces in encoder.encode(batch.column(1).to_pylist())]
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64())],
                                  names=["doc_id", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long")


def context_totals(lengths: DataFrame) -> DataFrame:
    """What each context limit means for the corpus, one row per occurring length.

    Columns: context_limit; documents (exactly so long); documents_over and
    tokens_over (longer ones and all their tokens); truncated_tokens (tokens
    left when every document is cut at the limit); total_tokens; and
    quantile, the share of documents that fit the limit. Between two rows
    every count but truncated_tokens stays as in the lower row, and that one
    grows by documents_over with each further token, so the table answers
    any limit exactly. No documents, no rows.

    Documents meet in a histogram by length. Suffix sums over it are made in
    spans of lengths and then over the few spans.
    """
    histogram = stored(lengths.groupBy(F.col("n_tokens").alias("context_limit"))
                 .agg(F.count("*").alias("documents"))
                 .withColumn("tokens", F.col("context_limit") * F.col("documents"))
                 .withColumn("span", F.floor(F.col("context_limit") / SPAN)), "length_histogram")
    longer = Window.partitionBy("span").orderBy("context_limit").rowsBetween(1, Window.unboundedFollowing)
    later = Window.orderBy("span").rowsBetween(1, Window.unboundedFollowing)
    whole = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spans = (histogram.groupBy("span").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
             .select("span", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_documents"),
                     F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
                     F.sum("d").over(whole).alias("total_documents"),
                     F.sum("t").over(whole).alias("total_tokens")))
    return (histogram
            .withColumn("documents_over", F.coalesce(F.sum("documents").over(longer), F.lit(0)))
            .withColumn("tokens_over", F.coalesce(F.sum("tokens").over(longer), F.lit(0)))
            .join(spans, "span")
            .withColumn("documents_over", F.col("documents_over") + F.col("later_documents"))
            .withColumn("tokens_over", F.col("tokens_over") + F.col("later_tokens"))
            .select("context_limit", "documents", "documents_over", "tokens_over",
                    (F.col("total_tokens") - F.col("tokens_over")
                     + F.col("documents_over") * F.col("context_limit")).alias("truncated_tokens"),
                    "total_tokens",
                    (1 - F.col("documents_over") / F.col("total_documents")).alias("quantile")))
