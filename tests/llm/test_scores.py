"""Learned operators on held-out rows, tokens against the public library, shards and vectors against brute force."""

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.llm import byte_pairs, language, main_text, neighbours, quality, sharding, toxicity
from fleetlens.llm.page_layouts import labelled_page
from fleetlens.llm.tables import read, send_package

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.1")


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    send_package(spark)
    r = random.Random(8)
    signs = ["'", "s", "re", "ll", " ", "  ", "\n", "\t", " ", "1", "é", "Ж", "日", "!", "\x1c", "\x85", "😀", "word", " the"]
    texts = ["".join(r.choice(signs) for _ in range(r.randint(0, 30))) for _ in range(3000)] + [None, "", "a" * 30_000, "it's we'll"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_pairs.read_ranks(spark, f"file://{path}")
    assert ranks == {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    expected = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(texts)), "token_id int, text string").withColumn("decoded", F.lit(1))
    for row in byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect():
        text = texts[row.token_id] or ""
        assert row.token_ids == expected.encode_ordinary(text) and bytes(row.decoded) == text.encode()


@pytest.mark.parametrize("operator,label,floor", [(toxicity, "toxic", 0.95), (quality, "quality", 0.97)])
def test_scores_of_held_out_documents(spark, tables, operator, label, floor):
    docs = read(spark, tables, "documents").select("doc_id", "text")
    labels = read(spark, tables, "labels")
    machine = operator.fit(docs, labels.where("doc_id % 4 <> 0"))
    scored = operator.score(docs, machine).join(labels.where("doc_id % 4 = 0"), "doc_id")
    assert scored.agg(F.avg((F.col("score").between(0, 1) & ((F.col("score") >= 0.5) == (F.col(label) == 1))).cast("int"))).first()[0] >= floor
    odd = operator.score(spark.createDataFrame([(None, None), (1, ""), (2, "a" * 50_000)], "doc_id long, text string"), machine)
    assert [0 <= r.score <= 1 for r in odd.collect()] == [True] * 3
    assert operator.score(docs.where("false"), machine).count() == 0


def test_scores_without_labels(spark, tables):
    docs = read(spark, tables, "documents").select("doc_id", "text").limit(5)
    machine = toxicity.fit(docs, read(spark, tables, "labels").where("false"))
    assert {r.score for r in toxicity.score(docs, machine).collect()} == {0.5}


def test_terms_that_tell_something_only_together(spark):
    """In these made-up texts two words are as common in harmless as in toxic ones; 1,200 others tell more by themselves."""
    send_package(spark)
    r, rows = random.Random(3), []
    for i in range(5000):
        toxic, one = i % 2, r.random() < 0.5
        words = [str(r.randrange(3000)) for _ in range(12)] + ["xa"] * one + ["xb"] * (one == bool(toxic))
        if i < 4000 and i % 4 < 2:
            words += [str(r.randrange(600) + 4000 + 2000 * toxic) for _ in range(4)]
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4, "doc_id")
    machine = toxicity.fit(docs.select("doc_id", "text"), docs.where("doc_id < 4000").select("doc_id", "toxic"))
    scored = toxicity.score(docs.where("doc_id >= 4000"), machine)
    assert scored.agg(F.avg(((F.col("score") >= 0.5) == (F.col("toxic") == 1)).cast("int"))).first()[0] >= 0.8


def test_documents_without_labels_are_judged_by_the_labelled_ones(spark, scratch):
    """Made-up texts; the insult is invented."""
    send_package(spark)
    rows = [(i, "you zorgel" if i % 2 else "good day", i % 2) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").coalesce(1)
    docs.select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    docs.where("doc_id < 40").select("doc_id", "toxic").write.parquet(f"{scratch}/labels.parquet")
    new = docs.where("doc_id >= 40").select("doc_id", "text")
    assert {r.doc_id for r in corpus_pipeline.drop_toxic(spark, new, scratch).collect()} == set(range(40, 60, 2))
    docs.where("false").select("doc_id", "toxic").write.mode("overwrite").parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, new, scratch).count() == 20


def test_copies_of_long_vectors_are_found():
    r = np.random.default_rng(4)
    rotation = np.linalg.qr(r.normal(size=(64, 64)))[0]
    for _ in range(100):
        x = 1000 * r.normal(size=(500, 64))
        x[r.permutation(500)[:200]] = x[0]
        same = int((x == x[0]).all(axis=1).sum()) - 1
        _, _, distance = neighbours._scan(x[:1], np.array([0]), x, np.arange(500), rotation, 10)
        assert same >= 10 and distance.tolist() == [0.0] * 10


def test_languages(spark, tables):
    docs = read(spark, tables, "documents")
    model = language.fit(docs.where("doc_id % 4 <> 0"))
    found = language.identify(docs.where("doc_id % 4 = 0"), model)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.99
    parts = {r.lang: r.text for r in docs.where("length(text) between 300 and 900 and lang in ('en', 'es')").orderBy("doc_id").limit(40).collect()}
    rows = spark.createDataFrame([(parts["en"] + "\n" + parts["es"],), (None,), ("",), ("12 !… 3",)], "text string")
    mixed, *others = language.identify(rows, model).collect()
    assert (mixed.spans[0].lang, mixed.spans[-1].lang) == ("en", "es")      # stored texts may quote other languages between
    assert [(r.lang_pred, r.score, r.spans) for r in others] == [("und", 0.0, [])] * 3


def test_shards_only_grow_into_the_new_one(spark):
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000, np.uint64)
    for shards in (1, 2, 24):
        now, grown = sharding.jump_hash(keys, shards), sharding.jump_hash(keys, shards + 1)
        assert now.min() == 0 and now.max() == shards - 1 and set(grown[grown != now]) == {shards}
        assert abs(np.bincount(now) / len(keys) * shards - 1).max() < 0.2
    rows = spark.createDataFrame([(i // 2 if i else None,) for i in range(500)], "doc_id long")
    dealt = sharding.with_slots(rows.withColumn("shard", sharding.shard_of(F.col("doc_id"), 3)), "shard", "doc_id").collect()
    for shard in range(3):
        slots = sorted(r.slot for r in dealt if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_nearest_vectors(spark):
    r = np.random.default_rng(2)
    x = np.concatenate([r.normal(size=(40, 24))[r.integers(0, 40, 3000)] + 0.3 * r.normal(size=(3000, 24)), np.ones((600, 24))])
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] * 24]
    rows = spark.createDataFrame([*enumerate(x.tolist()), *enumerate(odd, len(x))], "vec_id long, embedding array<double>")
    send_package(spark)
    found = {}
    for row in neighbours.nearest(rows, rows.where("vec_id % 50 = 0"), k=5).collect():
        found.setdefault(row.query_id, []).append((row.rank, row.vec_id, row.score))
    assert set(found) == set(range(0, len(x), 50))
    hits = 0
    for query, got in found.items():
        distance = np.sqrt(((x - x[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(len(x)), distance)).tolist() if i != query][:5]
        hits += len(set(order) & {g[1] for g in got})
        assert sorted(g[0] for g in got) == [1, 2, 3, 4, 5] and all(np.isclose(distance[g[1]], g[2]) for g in got)
    assert hits >= 0.9 * 5 * len(found)
    few = neighbours.nearest(rows.where("vec_id < 4"), rows.where("vec_id = 0"), k=10).collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3]
    assert neighbours.nearest(rows.where("false"), rows, k=3).count() == 0


def test_formulas_and_pages_with_an_open_head_keep_their_text():
    for page in ("<html><head><title>No</title><meta charset=utf-8><p>One <math><mi>x</mi><mo>=</mo><mn>2</mn></math> two.</p>",
                 "<head><title>No</title></head><body><p>One <math><mi>x</mi><mo>=</mo><mn>2</mn></math> two.</p>"):
        blocks = main_text.Blocks()
        blocks.add(page, 0)
        assert "".join(text for _, text in blocks.texts).split() == ["One", "x=2", "two."]


def test_class_words_do_not_overrule_an_article_element():
    trees = main_text.fit(400)
    story = "<h1>Title</h1>" + "<p>" + "Some words of a long story, told in full. " * 8 + "</p>"
    for tag, name in [("article", "post has-sidebar"), ("main", "overflow-hidden"), ("article", "comments-open")]:
        blocks = main_text.Blocks()
        blocks.add(f'<body><nav><ul><li><a href="/">Home</a></ul></nav><{tag} class="{name}">{story * 3}</{tag}><footer>End</footer>', 0)
        kept = main_text.decide(blocks, trees.log_odds(blocks.features()))
        text = "".join(text for block, text in blocks.texts if kept[block])
        assert text.count("Title") == 3 and text.count("told in full.") == 24 and "Home" not in text and "End" not in text


def test_main_texts(spark):
    send_package(spark)
    trees = main_text.fit(400)
    page = ('<html><head><title>No</title><script>var t="</p>";</script></head><body><nav><ul><li><a href="/">Menu</a></ul></nav>'
            '<!-- x --><div class="content"><h1>A &amp; B</h1><p>One <b>tw</b>o\n three.<p>Four&nbsp;five.</p><div class="comments">'
            '<p>Nice, I like it.</p></div></div><div class="cookie-notice">We use cookies.</div><footer>End</footer>')
    rows = spark.createDataFrame([(0, page, "old"), (1, None, None), (2, "", None), (3, "<", None)], "page_id int, html string, text string")
    got = {r.page_id: r.text for r in main_text.extract(rows, trees).collect()}
    assert got[0] == "A & B One two three. Four five." and got[1] == got[2] == ""
    blocks = main_text.Blocks()
    blocks.add(labelled_page(99)[0], 0)
    kept = main_text.decide(blocks, trees.log_odds(blocks.features()))
    assert all(kept[p] for k, p in zip(kept, blocks.parent) if k and p >= 0)
