"""Whole-table jobs and the corpus pipeline over small tables that are made up here, against plain Python versions."""

import hashlib
import os
import random
import zlib

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.llm import jobs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS = [f"{a}{b}{c}" for a in "bdfgklm" for b in ("a", "é", "io", "u") for c in ("n", "rs", "t", "Lk", "p")]
TOXIC = {i for i in range(400) if i % 4 == 3}
BLANK, NEAR_COPY, FROM_BENCHMARK, SHARED_LINE = (500, 501), 502, 503, 504


def _sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Made-up documents; every fourth one holds an invented insult."""
    r = random.Random(12)
    line = lambda n: " ".join(r.choice(WORDS) for _ in range(n))
    out = {i: line(70) + (" you zorgel" * 3 if i in TOXIC else "") for i in range(400)}
    out |= {BLANK[0]: None, BLANK[1]: "", NEAR_COPY: out[4].rsplit(" ", 1)[0] + " other",
            FROM_BENCHMARK: line(30) + ", one two three four five six seven eight nine ten! " + line(30),
            SHARED_LINE: out[5].encode().upper().decode() + " \n" + line(20)}
    return out


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, text, "en", "made up", len(text or ""), 1.0, None) for i, text in texts.items()]
    items = [(i, "zero one two three four five six seven eight nine ten eleven") for i in range(30)] + [(50, "Zero. One"), (51, None)]
    for name, rows, schema in [
            ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long, score double, kept boolean"),
            ("labels", [(i, int(i in TOXIC), int(i in TOXIC)) for i in range(300)], "doc_id long, quality int, toxic int"),
            ("benchmark", items, "item_id long, text string")]:
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def library(spark):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=jobs.vocabulary_ranks(spark), special_tokens={})


def test_token_digests(spark, tables, texts, library):
    for row in jobs.token_digests(spark, tables).collect():
        text = texts[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert row[1:] == (len(ids), _sha(",".join(map(str, ids))), _sha(text))


def test_repeated_lines(spark, tables, texts):
    got = {r.doc_id: r[1:] for r in jobs.repeated_lines(spark, tables).collect()}
    left = dict(texts) | {SHARED_LINE: texts[SHARED_LINE].split("\n")[1]}
    assert got == {i: ((text or "").count("\n") + 1, int(left[i] != text), _sha(left[i] or "")) for i, text in texts.items()}


def test_benchmark_overlap(spark, tables, texts):
    got = {r.doc_id: r for r in jobs.benchmark_overlap(spark, tables).collect()}
    assert set(got) == set(texts)
    assert [i for i, r in got.items() if r.contaminated] == [FROM_BENCHMARK]
    assert got[FROM_BENCHMARK][1:5] == (70, 10, 30, _sha(",".join(sorted(map(str, range(30))))))
    assert got[BLANK[0]][1:5] == (0, 0, 0, _sha(""))


def _jump(key, shards):
    """Jump consistent hashing of one key."""
    shard, ahead = 0, 0
    while ahead < shards:
        shard, key = ahead, (key * 2862933555777941757 + 1) % 2 ** 64
        ahead = int((shard + 1) * (2.0 ** 31 / ((key >> 33) + 1)))
    return shard


def test_document_shards(spark, tables, texts):
    keys = {r[0]: r[1] % 2 ** 64 for r in spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id", F.xxhash64(F.lit(17), "doc_id")).collect()}
    rows = jobs.document_shards(spark, tables).collect()
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(data) + 8, zlib.crc32(data), "key")
        assert (r.shard, r.grown_shard) == (_jump(keys[r.doc_id], 24), _jump(keys[r.doc_id], 25))
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len(rows) == len(texts)


def test_pipeline(spark, tables, texts, library):
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, tables).collect()}
    assert set(got) == set(texts) - TOXIC - {NEAR_COPY, FROM_BENCHMARK}
    assert all(r.intact for r in got.values())
    for i in (0, 4, 5, *BLANK):
        assert got[i].token_ids == library.encode_ordinary(texts[i] or "")


def test_pipeline_over_empty_tables(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
