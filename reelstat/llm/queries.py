"""The corpus operators over whole tables, with production settings: f(spark, data_dir)."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import (ann, bpe, centroids, exact_knn, line_dedup, manifest, mixing, packing, page_text, quality,
                          secrets, simhash, token_counts)
from reelstat.llm.tables import read_table

SOURCE_WEIGHTS = (3, 1, 2)


def word_tokenizer() -> str:
    """The vocabulary file for lower-cased words, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """A third of the documents, by a checksum of their id: kept from training, for measuring."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, held_out, score, predicted: how likely each document is good text."""
    scores = quality.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"),
                                   may_learn=~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each context limit keeps and cuts, in documents and tokens."""
    return token_counts.context_totals(token_counts.document_lengths(
        read_table(spark, data_dir, "documents"), word_tokenizer()))


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, n_tokens and digests of the token ids and of the decoded text."""
    return bpe.round_trip_digests(read_table(spark, data_dir, "documents"), word_tokenizer())


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, fingerprint, component_id: SimHash over four-word shingles, linked at four bits or fewer."""
    return simhash.simhash_groups(read_table(spark, data_dir, "documents"), shingle=4, radius=4)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of secrets of each base kind, a digest of those spans, and all spans."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    kinds = [r.kind for r in secrets.BASE_RULES]

    def of(*wanted: str) -> Column:
        return F.filter("findings", lambda f: f["kind"].isin(*wanted))
    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(secrets.joined(of(*kinds)), 256).alias("base_sha256"), secrets.joined(F.col("findings")).alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """page_id, url, text, n_chars: the article of every web page."""
    return page_text.extract_pages(read_table(spark, data_dir, "pages"))


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best rows by integer inner product for every fiftieth vector."""
    return exact_knn.exact_top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the twenty largest inner products for every twentieth vector."""
    return ann.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, size, source_size, target, taken: a mix of half as many words again, by source weight."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"), list(SOURCE_WEIGHTS), share=1.5, most=2.0).drop("source")


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, text without lines that occur earlier in the corpus, and how many those were."""
    return line_dedup.drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "text", "dropped_lines")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The digests of every document up to the root of the corpus, and whether its copy still gives that root.

    Copies of a fifth of the documents have their letters A-Z lower-cased, so
    verification has changes to find.
    """
    changed = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    digests = {name: manifest.leaf_digest("doc_id", "source", "lang", "n_chars", text) for name, text in (("digest", "text"), ("copy", changed))}
    is_copy = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", digests["digest"].alias("digest"), F.when(is_copy, digests["copy"]).alias("copy"))
    proven = manifest.prove(leaves, ["doc_id"]).withColumn("folded_root", manifest.fold(F.coalesce("copy", "digest")))
    return proven.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", manifest.siblings_digest().alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset: documents in sequences of 2048 tokens."""
    pieces = packing.cut_documents(read_table(spark, data_dir, "documents"), word_tokenizer(), capacity=2048, end_id=1)
    return packing.pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), capacity=2048)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight exact k-means clusters of the vectors, with the digest of each centroid."""
    found = centroids.centroid_clusters(read_table(spark, data_dir, "embeddings"), clusters=8, rounds=10)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join(F.transform("centroid", lambda x: x.cast("string")), ","), 256)).drop("centroid")
