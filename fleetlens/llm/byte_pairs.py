"""Byte-level BPE over Arrow batches, by the ranks of a given vocabulary file.

A text is split into pre-tokens from arrays of character classes.  Two tiers
turn them into ids:

* a minimal perfect hash over the vocabulary resolves every pre-token that is
  one token as it stands, for a whole batch at once;
* each distinct other pre-token is merged once: a heap orders the candidate
  pairs by rank, and a linked list over its bytes joins them.

The vocabulary file has one token per line, base64 and rank; it is read through
Spark, so it may lie in any store that Spark reads.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlens.llm.words import give_back_memory, mixed, pieces, span_hashes, texts_of

#: Distinct merged pre-tokens in each of the two generations that a Python worker remembers.
_REMEMBERED = 300_000
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_NO_RANK = 1 << 31
#: Letters that form a token with an apostrophe before them.
_CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]


@cache
def _byte_values() -> np.ndarray:
    return np.random.default_rng(20240503).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


@cache
def _character_classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    classes = np.zeros(0x110000, np.uint8)
    for low in range(0, len(classes), 0x800):
        if 0xD800 <= low < 0xE000:      # surrogates are no characters
            continue
        plain = "".join(map(chr, range(low, low + 0x800)))
        for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
            for run in regex.finditer(pattern, plain):
                classes[low + run.start():low + run.end()] = kind
    return classes


def pre_tokens(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pre-tokens begin, as byte positions in ``data``.

    The same cuts as matching, again and again, ``'s|'t|'re|'ve|'m|'ll|'d``,
    an optional space with letters, numbers or other signs, white space that
    leaves its last character to what follows, or any white space.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    places = np.flatnonzero((data & 0xC0) != 0x80)
    kinds = _character_classes()[points]
    edges = np.searchsorted(places, offsets)          # texts as runs of characters
    text_first = np.zeros(len(points) + 1, bool)
    text_first[edges] = True
    begin = text_first[:-1].copy()
    begin[1:] |= kinds[1:] != kinds[:-1]
    # the last white space before a sign stands alone, or, if a space, with that sign
    word = np.flatnonzero(begin & (kinds != _SPACE) & ~text_first[:-1])
    word = word[kinds[word - 1] == _SPACE]
    begin[word - 1] = True
    begin[word[points[word - 1] == ord(" ")]] = False
    quote = np.flatnonzero(begin & (points == ord("'")))
    ends = edges[np.searchsorted(edges, quote, "right")] if len(quote) else quote
    free = np.ones(len(quote), bool)
    for letters in _CONTRACTIONS:
        fits = free & (quote + len(letters) < ends)
        for i, letter in enumerate(letters, 1):
            fits[fits] = points[quote[fits] + i] == ord(letter)
        hit = quote[fits]
        begin[hit + 1] = False
        after = hit + 1 + len(letters)
        begin[after[after < ends[fits]]] = True
        free &= ~fits
    return places[begin]


class PerfectHash:
    """A minimal perfect hash: each key has a place of its own from 0 to the number of keys.

    Keys that fall on a slot alone take it; the others go on to the next, smaller
    level.  A key's place is the number of taken slots before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels = []
        taken, rest = 0, keys
        while len(rest):
            slots = self._slots(rest, len(self.levels), 2 * len(rest))
            alone = np.bincount(slots, minlength=2 * len(rest)) == 1
            self.levels.append((alone, taken + np.cumsum(alone) - 1))
            taken += int(alone.sum())
            rest = rest[~alone[slots]]
        self.keys = np.empty(len(keys), np.uint64)
        self.keys[self._places(keys)] = keys

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        places, rest = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for i, (alone, place) in enumerate(self.levels):
            slots = self._slots(keys[rest], i, len(alone))
            hit = alone[slots]
            places[rest[hit]] = place[slots[hit]]
            rest = rest[~hit]
            if not len(rest):
                break
        return places

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's place, and whether it is one of the keys at all."""
        places = self._places(keys)
        return places, self.keys[places] == keys


class Vocabulary:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        self.pairs = np.full(1 << 16, -1)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.pairs[token[0] << 8 | token[1]] = rank
        tokens = list(ranks)
        ends = np.cumsum([len(t) for t in tokens])
        hashes = span_hashes(np.frombuffer(b"".join(tokens), np.uint8), ends - [len(t) for t in tokens], ends, _byte_values())
        self.whole = PerfectHash(hashes)
        self.ids = np.empty(len(tokens), np.uint32)
        self.ids[self.whole.find(hashes)[0]] = list(ranks.values())
        by_id = dict(zip(ranks.values(), tokens))
        self.tokens = pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.binary())
        self.recent: dict[int, bytes] = {}
        self.older: dict[int, bytes] = {}

    def merge(self, piece: bytes, ids: list[int], best: list[int]) -> list[int]:
        """Token ids of one pre-token: join the pair of lowest rank, the leftmost first, until none is left.

        ``ids`` has the id of each byte, and ``best`` the candidate that begins
        there: rank and position in one number, or -1.
        """
        n, rank_of = len(piece), self.ranks.get
        after, before = list(range(1, n + 2)), list(range(-1, n))
        heap = [x for x in best if x >= 0]
        heapify(heap)
        while heap:
            top = heappop(heap)
            i = top & 0xFFFFFFFF
            if best[i] != top:
                continue
            gone = after[i]
            end = after[i] = after[gone]
            ids[i], ids[gone] = top >> 32, -1
            best[gone] = best[i] = -1
            if end < n:
                before[end] = i
                rank = rank_of(piece[i:after[end]])
                if rank is not None:
                    best[i] = new = (rank << 32) + i
                    heappush(heap, new)
            left = before[i]
            if left >= 0:
                rank = rank_of(piece[left:end])
                if rank is None:
                    best[left] = -1
                else:
                    best[left] = new = (rank << 32) + left
                    heappush(heap, new)
        return [x for x in ids if x >= 0]

    def merge_all(self, pieces: list[bytes]) -> Iterator[bytes]:
        """The token ids of each pre-token as 32-bit integers."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(p) for p in pieces], dtype=np.int64)
        begins = np.concatenate([[0], ends[:-1]])
        ranks = np.full(len(data), -1)
        ranks[:-1] = self.pairs[data[:-1].astype(np.int32) << 8 | data[1:]]
        ranks[ends - 1] = -1              # no pair leaves its pre-token
        place = np.arange(len(data)) - np.repeat(begins, ends - begins)
        best, ids = np.where(ranks < 0, -1, (ranks << 32) + place).tolist(), self.bytes[data].tolist()
        for piece, low, high in zip(pieces, begins.tolist(), ends.tolist()):
            yield array("I", self.merge(piece, ids[low:high], best[low:high])).tobytes()

    def remembered(self, keys: list[int], pieces: Callable[[list[int]], list[bytes]]) -> list[bytes]:
        """The token ids of pre-tokens by hash; ``pieces`` gives the bytes of those at some places of ``keys``.

        A full generation replaces the older one, so pre-tokens in steady use are never merged again.
        """
        recent, older = self.recent.get, self.older.get
        found = [recent(k) or older(k) for k in keys]
        new = [i for i, ids in enumerate(found) if ids is None]
        if new:
            for i, ids in zip(new, self.merge_all(pieces(new))):
                found[i] = ids
        self.recent.update(zip(keys, found))
        if len(self.recent) >= _REMEMBERED:
            self.older, self.recent = self.recent, {}
        return found

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after the other, and where each text's ids begin and end."""
        starts = pre_tokens(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        ends = np.append(starts[1:], len(data))
        hashes = span_hashes(data, starts, ends, _byte_values())
        places, whole = self.whole.find(hashes)
        counts = np.ones(len(starts), np.int64)
        which, others = pd.factorize(hashes[~whole])
        where = np.empty(len(others), np.int64)
        where[which] = np.flatnonzero(~whole)

        def pieces_at(which_ones: list[int]) -> list[bytes]:
            text, at = data.tobytes(), where[which_ones]
            return [text[low:high] for low, high in zip(starts[at].tolist(), ends[at].tolist())]

        ids = self.remembered(others.tolist(), pieces_at)
        lengths = np.array([len(x) // 4 for x in ids], np.int64)
        flat = np.frombuffer(b"".join(ids), np.uint32)
        counts[~whole] = lengths[which]
        begins = np.concatenate([[0], np.cumsum(counts)])
        out = np.empty(begins[-1], np.uint32)
        out[begins[:-1][whole]] = self.ids[places[whole]]
        # copy each other pre-token's ids from its first occurrence's place in ``flat``
        own = counts[~whole]
        within = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
        out[np.repeat(begins[:-1][~whole], own) + within] = flat[np.repeat((np.cumsum(lengths) - lengths)[which], own) + within]
        return out, begins[np.searchsorted(starts, offsets)]

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids, gathered in one go; a null list gives none."""
        taken = self.tokens.take(token_ids.flatten())
        if taken.null_count:
            raise ValueError("token ids that the vocabulary does not have")
        counts = pc.fill_null(pc.list_value_length(token_ids), 0).to_numpy(zero_copy_only=False)
        sizes = np.concatenate([[0], np.cumsum(pc.binary_length(taken).to_numpy(zero_copy_only=False))])
        ends = sizes[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(token_ids), [None, pa.py_buffer(ends), taken.buffers()[2]])


_loaded: dict[int, Vocabulary] = {}


def _vocabulary(shared) -> Vocabulary:
    """The vocabulary of a broadcast, built once per Python worker."""
    key = hash(frozenset(shared.value.items()))
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Vocabulary(shared.value)
    return _loaded[key]


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The ranks by token bytes of a ``.tiktoken`` file."""
    lines = (r[0].split() for r in spark.read.text(path).toLocalIterator())
    return {base64.b64decode(x[0]): int(x[1]) for x in lines if x}


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with ``token_ids`` (array of int) for the whole ``text``; a null text has no tokens.

    Other columns come back unchanged; a column named ``token_ids`` is replaced.
    ``ranks`` is a vocabulary, which is broadcast: its size is that of its file.
    """
    docs = docs.drop("token_ids")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        vocabulary = _vocabulary(shared)
        for batch in pieces(batches):
            ids, begins = vocabulary.encode(*texts_of(batch.column("text")))
            tokens = pa.ListArray.from_arrays(begins.astype(np.int32), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, tokens], names=[*batch.schema.names, "token_ids"])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("token_ids", T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded`` (binary): the bytes of all its ``token_ids``; null ids give no bytes."""
    encoded = encoded.drop("decoded")
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        vocabulary = _vocabulary(shared)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, vocabulary.decode(batch.column("token_ids"))],
                                             names=[*batch.schema.names, "decoded"])
        give_back_memory()

    return encoded.mapInArrow(run, T.StructType([*encoded.schema, T.StructField("decoded", T.BinaryType())]))
