"""Ranked lexical search: the best documents for each of a set of questions.

A word that few documents have says more than a common one, and a short text
that repeats it more than a long one.  The scores are whole numbers, so they do
not depend on the order of additions.

Every task goes through its documents in blocks and answers all questions term
by term, the rarest first.  A document gets an accumulator when a term finds it.
Once the terms still to come cannot lift a new document over the k-th best
partial score, no more accumulators are made, and the remaining, common terms only
complete the scores of the documents that are still in the race.  The k best of
earlier blocks keep the bar high for later ones.

The questions are handled in parts of at most ``TERMS`` terms, each of which goes
to all tasks; the documents are read twice per part and never shuffled.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import kept
from fleetlens.llm.words import PUNCTUATION, pieces, texts_of, words_of

#: Terms of questions that are sent to the tasks at once, at most about.
TERMS = 200_000
#: Occurrences (document, term) that a block holds at most about.
_BLOCK = 2_000_000
_SALTS = 64


def _question_terms(batches):
    """The distinct word hashes of each question."""
    for batch in pieces(batches):
        words = words_of(texts_of(batch.column("text")), PUNCTUATION)
        terms = [np.unique(words.hashes[low:high]).view(np.int64) for low, high in zip(words.first[:-1], words.first[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(terms, pa.list_(pa.int64()))], names=["item_id", "terms"])


def _occurrences(batch: pa.RecordBatch, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words per text; and text, term and count for every one of ``terms`` (sorted) that a text has."""
    words = words_of(texts_of(batch.column("text")), PUNCTUATION)
    lengths = np.diff(words.first)
    at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
    hit = terms[at] == words.hashes
    found, counts = np.unique(np.repeat(np.arange(len(lengths)), lengths)[hit] * len(terms) + at[hit], return_counts=True)
    return lengths, found // len(terms), found % len(terms), counts


def _statistics(terms: np.ndarray):
    """Documents with each term; as term -1 all documents with words, as -2 all words."""
    def run(batches):
        having = np.zeros(len(terms) + 2, np.int64)
        for batch in pieces(batches):
            lengths, _, term, _ = _occurrences(batch, terms)
            having[:-2] += np.bincount(term, minlength=len(terms))
            having[-2:] += lengths.sum(), np.count_nonzero(lengths)
        at = np.flatnonzero(having)
        yield pa.RecordBatch.from_arrays([pa.array(np.where(at < len(terms), at, at - len(having))), pa.array(having[at])],
                                         names=["term", "n"])
    return run


def best_of_block(starts: np.ndarray, docs: np.ndarray, parts: np.ndarray, highest: np.ndarray, question: np.ndarray,
                  weights: np.ndarray, scores: np.ndarray, k: int, bar: int) -> np.ndarray:
    """Documents that may be among the ``k`` best of a question; their exact scores stand in ``scores``.

    ``docs`` and ``parts`` (what an occurrence counts, times its term's weight) lie in order of term and document,
    those of term t from ``starts[t]``; ``highest[t]`` is the largest part.  ``question`` names its terms, rarest
    first.  ``scores`` is all 0 on entry and must be cleared by the caller.  A document below ``bar`` is of no use.
    """
    coming = np.append(np.cumsum((weights[question] * highest[question])[::-1])[::-1], 0)
    race = docs[:0]
    made = False
    for i, t in enumerate(question):
        own = slice(starts[t], starts[t + 1])
        if not made and coming[i] < bar:
            # what none of the terms so far has found stays below the bar
            made, race = True, np.flatnonzero(scores)
        if made:
            race = race[scores[race] + coming[i] >= bar]
            if not len(race):
                return race
            at = np.searchsorted(docs[own], race)
            has = at < own.stop - own.start
            has[has] = docs[own][at[has]] == race[has]
            scores[race[has]] += weights[t] * parts[own][at[has]]
        else:
            scores[docs[own]] += weights[t] * parts[own]
        partial = scores[race] if made else scores[scores > 0]
        if len(partial) >= k:
            bar = max(bar, np.partition(partial, len(partial) - k)[len(partial) - k])
    race = race if made else np.flatnonzero(scores)
    return race[(scores[race] >= bar) & (scores[race] > 0)]


def _searched(terms: np.ndarray, questions: list[tuple[int, np.ndarray]], weights: np.ndarray, documents: int, words: int, k: int):
    """The ``k`` best documents of a task for every question."""
    def run(batches):
        best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item, _ in questions}
        ids, texts, found, parts, held = [], 0, [], [], 0

        def answer():
            doc, term, part = (np.concatenate(x) for x in zip(*found))
            names = np.concatenate(ids)
            order = np.lexsort((doc, term))
            doc, term, part = doc[order], term[order], part[order]
            starts = np.searchsorted(term, np.arange(len(terms) + 1))
            highest = np.zeros(len(terms), np.int64)
            full = np.flatnonzero(np.diff(starts))
            if len(full):
                highest[full] = np.maximum.reduceat(part, starts[full])
            scores = np.zeros(len(names), np.int64)
            for item, question in questions:
                old_ids, old = best[item]
                new = best_of_block(starts, doc, part, highest, question, weights, scores, k, int(old[-1]) if len(old) >= k else 1)
                all_ids, every = np.concatenate([old_ids, names[new]]), np.concatenate([old, scores[new]])
                top = np.lexsort((all_ids, -every))[:k]
                best[item] = all_ids[top], every[top]
                scores[:] = 0

        for batch in pieces(batches):
            lengths, doc, term, counts = _occurrences(batch, terms)
            m = 50 + 50 * lengths * documents // max(words, 1)
            found.append((doc + texts, term, 1_000_000_000 * counts // (1000 * counts + 20 * m[doc])))
            ids.append(batch.column("doc_id").to_numpy())
            texts, held = texts + len(lengths), held + len(doc) + len(lengths)
            if held >= _BLOCK:
                answer()
                ids, texts, found, held = [], 0, [], 0
        if texts:
            answer()
        for item, (docs, scores) in best.items():
            if len(docs):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(docs), item)), pa.array(docs), pa.array(scores)],
                                                 names=["item_id", "doc_id", "score"])
    return run


def search(docs: DataFrame, questions: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best rows of ``docs`` (``doc_id``: an integer, ``text``) for each of ``questions`` (``item_id``, ``text``).

    Output: ``item_id, rank, doc_id, score``, ranks from 1, equal scores by smaller ``doc_id``.  Words are runs of letters,
    digits and non-ASCII characters; ASCII case does not count, nor how often a question has a word.  With N documents that
    have words, L words in all, n in the document, df documents that have a word and tf occurrences of it in the document,
    the word adds ``w * (10^9 tf div (10^3 tf + 20 m))``, where ``w = floor(1000 ln((2N + 2) / (2 df + 1)))`` and
    ``m = 50 + (50 n N) div L``.

    Only scores above 0 count; a question without words, or with words that no document has, gives no row.  Rows of ``docs``
    without ``doc_id`` count in the statistics but are not found.  Repeated rows are found each for itself, and so are the
    answers to a repeated ``item_id`` put together.
    """
    asked = kept(questions.select(F.col("item_id").cast("long").alias("item_id"), "text")
                 .mapInArrow(_question_terms, "item_id long, terms array<long>").where("size(terms) > 0"), "questions")
    size = asked.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]
    count = -(-size // TERMS)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for part in range(count):
        now = _search_part(docs, asked.where(F.pmod(F.xxhash64("item_id", "terms"), F.lit(count)) == part), k)
        found = now if found is None else found.unionByName(now)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = [F.desc("score"), F.col("doc_id")]
    # tasks are many and each sends its own best: they are thinned out in small groups first
    salted = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(_SALTS))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(salted)).where(F.col("rank") <= k)
    return (found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
            .where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))


def _search_part(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The best documents of every task for a bounded part of the questions."""
    rows = [(row.item_id, np.array(row.terms, np.int64).view(np.uint64)) for row in asked.collect()]
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *(t for _, t in rows)]))
    if not len(terms):
        return docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    counted = docs.select("text").mapInArrow(_statistics(terms), "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    having = np.zeros(len(terms) + 2, np.int64)
    for term, n in counted:
        having[term] = n
    having, (words, documents) = having[:-2], having[-2:].tolist()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in having.tolist()], np.int64)
    questions = []
    for item, own in rows:
        at = np.searchsorted(terms, own)
        questions.append((item, at[np.argsort(having[at], kind="stable")]))
    return docs.where("doc_id is not null").mapInArrow(_searched(terms, questions, weights, documents, words, k),
                                                       "item_id long, doc_id long, score long")
