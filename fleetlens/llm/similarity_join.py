"""Similarity join of documents on their word shingles, by signature trees.

Two documents are linked if their shingle sets agree by a given share.  Documents
that may be linked are first brought together in families (by min-hash
buckets, see ``near_duplicates``).  Within a family the join is exact:

* Every document has a signature, a bitmap with a bit set for each hashed
  shingle.  A tree combines them: a node holds the OR of the bitmaps below it
  and the range of their set sizes.
* The tree is joined with itself from the root down.  Two nodes can only hold a
  link if their common bits, and the smaller of their sizes, allow the overlap that the
  wanted similarity needs; otherwise all pairs below them are left out.
* Pairs of documents that remain are compared on their full sets, unless other
  links already connect them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.grouped import links_to_first, links_within, sorted_groups
from fleetlens.llm.near_duplicates import candidate_families, family_sets, with_components

#: Documents of a family that meet in one tree.
_BLOCK = 512
_FANOUT = 8
_MOST_BITS = 1 << 17
#: Bytes of bitmaps that are combined at once.
_AT_ONCE = 1 << 24


class Level(NamedTuple):
    bitmaps: np.ndarray    # one row of 64-bit words per node
    smallest: np.ndarray   # sizes of the sets below a node
    largest: np.ndarray
    hidden: np.ndarray     # shingles of a set, at most, whose bit another one has set already


def signature_tree(sets: list[np.ndarray]) -> list[Level]:
    """The levels of the tree over ``sets`` (in this order), from the root to the sets themselves."""
    sizes = np.array([len(x) for x in sets])
    bits = min(_MOST_BITS, max(64, 1 << int(8 * sizes.max() - 1).bit_length()))
    marks = np.zeros((len(sets), bits // 8), np.uint8)
    for row, shingles in zip(marks, sets):
        at = np.zeros(bits, np.uint8)
        at[(shingles >> np.uint64(20)) % np.uint64(bits)] = 1
        row[:] = np.packbits(at)
    bitmaps = marks.view(np.uint64)
    levels = [Level(bitmaps, sizes, sizes, sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64))]
    while len(levels[-1].smallest) > 1:
        below, cuts = levels[-1], np.arange(0, len(levels[-1].smallest), _FANOUT)
        levels.append(Level(np.bitwise_or.reduceat(below.bitmaps, cuts), np.minimum.reduceat(below.smallest, cuts),
                            np.maximum.reduceat(below.largest, cuts), np.maximum.reduceat(below.hidden, cuts)))
    return levels[::-1]


def _may_link(level: Level, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the largest possible overlap of sets below nodes ``a`` and ``b`` allows a link."""
    needed = percent * (level.smallest[a] + level.smallest[b])
    most = np.minimum(level.largest[a], level.largest[b])
    fit = (100 + percent) * most >= needed
    fit &= (100 * level.largest[a] >= percent * level.smallest[b]) & (100 * level.largest[b] >= percent * level.smallest[a])
    at, step = np.flatnonzero(fit), max(1, _AT_ONCE // (8 * level.bitmaps.shape[1]))
    for low in range(0, len(at), step):
        now = at[low:low + step]
        common = np.bitwise_count(level.bitmaps[a[now]] & level.bitmaps[b[now]]).sum(axis=1, dtype=np.int64)
        fit[now] = (100 + percent) * (common + np.minimum(level.hidden[a[now]], level.hidden[b[now]])) >= needed[now]
    return fit


def possible_pairs(levels: list[Level], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets (by their places) that signatures and sizes do not rule out."""
    a = b = np.zeros(1, np.int64)
    for depth, level in enumerate(levels):
        if depth:
            step = np.arange(_FANOUT)
            a, b = (np.repeat(a * _FANOUT, _FANOUT**2).reshape(-1, _FANOUT, _FANOUT) + step[:, None],
                    np.repeat(b * _FANOUT, _FANOUT**2).reshape(-1, _FANOUT, _FANOUT) + step)
            a, b = a.ravel(), b.ravel()
            real = (a <= b) & (b < len(level.smallest))
            a, b = a[real], b[real]
        fit = _may_link(level, a, b, percent)
        a, b = a[fit], b[fit]
    return a[a < b], b[a < b]


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the place of one set per connected component, the same for all that links connect."""
    order = np.lexsort((np.array([x[0] for x in sets]), [int(len(x)).bit_length() for x in sets]))
    sets = [sets[i] for i in order]
    root = np.arange(len(sets))
    a, b = possible_pairs(signature_tree(sets), percent)
    while len(a):
        x, y = sets[a[0]], sets[b[0]]
        at = np.minimum(np.searchsorted(y, x), len(y) - 1)
        common = np.count_nonzero(y[at] == x)
        a_root, b_root = root[a[0]], root[b[0]]
        a, b = a[1:], b[1:]
        if 100 * common >= percent * (len(x) + len(y) - common):
            root[root == b_root] = a_root
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
    out = np.empty_like(root)
    out[order] = order[root]
    return out


def _family_links(percent: int):
    def run(batches):
        for group in sorted_groups(batches, "family", "pair"):
            sets = [np.frombuffer(x, np.uint64) for x in group.column("shingles").to_pylist()]
            links = links_to_first(group.column("doc_id").to_numpy(), linked_sets(sets, percent))
            if links.num_rows:
                yield links
    return run


def similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id``: an integer, ``text``).

    Two documents are linked if ``percent`` of 100 of all their distinct ``shingle``-word shingles are common to both;
    ASCII case and white space do not count.  ``component_id`` is the smallest ``doc_id`` that can be reached over
    links, a document's own if it has none.  A text of fewer words is one shingle.  An empty or null text has none and is
    linked with nothing, as is a row without ``doc_id`` (its ``component_id`` is null).  Rows that repeat a ``doc_id`` each
    come back; they should have the same text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = candidate_families(docs, shingle, percent)
    members = family_sets(docs, found.families, shingle)
    return with_components(found, links_within(members, "family", _BLOCK, _family_links(percent), F.octet_length("shingles")))
