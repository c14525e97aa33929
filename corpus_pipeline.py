"""From raw documents to training tokens, stage by stage.

Each stage takes what the one before it kept, and its result is written to the
shared checkpoint folder before the next begins.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import byte_pairs, decontamination, line_dedup, near_duplicates, toxicity
from fleetlens.llm.jobs import vocabulary_ranks
from fleetlens.llm.tables import kept, read, send_package


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic, by all labelled documents; without labels of both kinds, all."""
    known = read(spark, tables_dir, "documents")
    labels = read(spark, tables_dir, "labels").join(known.select("doc_id"), "doc_id", "left_semi")
    if labels.where("toxic in (0, 1)").select("toxic").distinct().count() < 2:
        return docs
    machine = toxicity.fit(known, labels)
    return toxicity.score(docs, machine).where("score < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that a document of smaller id already has."""
    send_package(spark)
    cut = line_dedup.without_repeated_lines(docs)
    return cut.select(*(F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")).alias("n_chars")
                        if c == "n_chars" else c for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group in which four fifths of the five-word shingles agree."""
    send_package(spark)
    others = near_duplicates.near_duplicates(docs, shingle=5, percent=80).where("not kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    hits = decontamination.benchmark_hits(docs, read(spark, tables_dir, "benchmark"))
    return docs.join(hits.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's token ids; ``intact`` tells that they decode to its text."""
    send_package(spark)
    ranks = vocabulary_ranks(spark)
    decoded = byte_pairs.decode(byte_pairs.encode(docs.select("doc_id", "lang", "source", "text"), ranks), ranks)
    return decoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids",
                          (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("intact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of all documents that pass every stage."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
