"""The operators applied to whole tables with production settings, as functions of a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (byte_pairs, decontamination, language, lexical_search, line_dedup, main_text, near_duplicates,
                           neighbours, quality, sharding, similarity_join, toxicity)
from fleetlens.llm.tables import read


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents of which at least 85% of three-word shingles agree."""
    return near_duplicates.near_duplicates(read(spark, tables_dir, "documents"), shingle=3, percent=85)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once lines known from other documents are gone."""
    docs = line_dedup.without_repeated_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in benchmark items, and in which."""
    hits = decontamination.benchmark_hits(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def vocabulary_ranks(spark: SparkSession, vocabulary: str | None = None) -> dict[bytes, int]:
    """The ranks of a vocabulary file; by default the multilingual one in the folder that TOKENIZER_DIR names."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_pairs.read_ranks(spark, f"file://{vocabulary}" if vocabulary.startswith("/") else vocabulary)


def token_digests(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document as byte-pair tokens and back, as counts and digests."""
    ranks = vocabulary_ranks(spark, vocabulary)
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    texts = byte_pairs.decode(byte_pairs.encode(docs, ranks).drop("text"), ranks)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return texts.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def _fold(parts: int):
    """The fold of a document: the checksum of its id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def _judged(scored: DataFrame, held_out) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of the labelled ones."""
    docs, labels = read(spark, tables_dir, "documents").select("doc_id", "text"), read(spark, tables_dir, "labels")
    machine = toxicity.fit(docs, labels.where(_fold(5) != 0))
    return _judged(toxicity.score(docs, machine), _fold(5) == 0)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good every document is, learned from two thirds of the labelled ones."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "n_chars")
    machine = quality.fit(docs, read(spark, tables_dir, "labels").where(_fold(3) != 1), metadata=["n_chars"])
    return _judged(quality.score(docs, machine, metadata=["n_chars"]), _fold(3) == 1)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document, learned from three quarters of them."""
    docs = read(spark, tables_dir, "documents")
    model = language.fit(docs.select("doc_id", "text", "lang").where(_fold(4) != 2))
    return (language.identify(docs.select("doc_id", "text"), model)
            .select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard and place in it, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), shards).alias("shard"),
        sharding.shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"))
    return (sharding.with_slots(docs, "shard", "doc_id").withColumn("slot", F.col("slot").cast("long"))
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page as plain text."""
    pages = main_text.extract(read(spark, tables_dir, "pages").select("page_id", "url", "html"), main_text.fit())
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that are most about each benchmark item."""
    return lexical_search.search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), k=50)


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents connected by sharing at least 80% of their five-word shingles."""
    return similarity_join.similar_documents(read(spark, tables_dir, "documents"), shingle=5, percent=80)
