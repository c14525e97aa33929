"""Removing lines that an earlier document already holds.

Every line long enough to matter becomes a 128-bit hash with its document and
position.  The hashes are partitioned by range over (hash, document, position)
and sorted, so one pass over a partition sees a line's first document first and
can mark all later ones.  The range may cut between two documents of the same
hash: a line that fills a third of the corpus is spread over many partitions.
Only a partition's first line can have begun in an earlier one; those rows stay
open in the first pass and are settled with one owner per partition.

The outcome is one compressed bitmap per document that loses lines, not text.
"""

from __future__ import annotations

import zlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.tables import kept
from fleetlens.llm.words import give_back_memory

MIN_LENGTH = 10
_BLANKS = " \t\n\x0b\x0c\r"
_MARKS = "h1 long, h2 long, doc_id long, line int, open boolean"


def line_key(line):
    """The line without blanks at its ends, A-Z in lower case."""
    line = F.btrim(line, F.lit(_BLANKS))
    ascii_only = F.octet_length(line) == F.length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(
        F.translate(line, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _mark_repeats(batches):
    """Rows of a line's later documents; all rows of the first line and the last line's first row stay open."""
    schema = pa.schema([("h1", pa.int64()), ("h2", pa.int64()), ("doc_id", pa.int64()), ("line", pa.int32()),
                        ("open", pa.bool_())])
    head = last = owner = None
    for batch in batches:
        if not batch.num_rows:
            continue
        h1, h2, doc, line = (batch.column(i).to_numpy() for i in range(4))
        head = head or (h1[0], h2[0])
        new = np.ones(len(h1), bool)
        new[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
        new[0] = last != (h1[0], h2[0])
        begins = np.flatnonzero(new)
        group = np.cumsum(new) - new[0]
        firsts = doc[begins] if new[0] else np.concatenate([[owner[0]], doc[begins]])
        is_open = (h1 == head[0]) & (h2 == head[1])
        if len(begins):
            owner = (int(doc[begins[-1]]), int(line[begins[-1]]))
        last = (h1[-1], h2[-1])
        out = is_open | (doc != firsts[group])
        yield pa.RecordBatch.from_arrays([pa.array(x[out]) for x in (h1, h2, doc, line, is_open)], schema=schema)
    if last is not None:
        yield pa.RecordBatch.from_pylist(
            [{"h1": int(last[0]), "h2": int(last[1]), "doc_id": owner[0], "line": owner[1], "open": True}], schema)


def _pack(batches):
    for batch in batches:
        maps = []
        for lines in batch.column(1).to_pylist():
            bits = np.ones(max(lines) // 8 * 8 + 8, bool)
            bits[lines] = False
            maps.append(zlib.compress(np.packbits(bits).tobytes()))
        counts = [len(set(x)) for x in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(maps, pa.binary())],
                                         names=["doc_id", "n_dropped", "keep"])


def keep_bitmaps(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Which lines each document keeps: ``doc_id, n_dropped, keep``, one row per document that loses lines.

    ``docs`` has ``doc_id`` (an integer) and ``text``.  A line found in several
    documents stays in the smallest ``doc_id`` only, there with all its
    repeats.  Lines of fewer than ``min_length`` characters always stay.
    ``keep`` is a zlib-compressed bitmap, first line first; lines past its end
    are kept.  A null text has one empty line; rows without ``doc_id`` take no
    part; rows that repeat a ``doc_id`` count as one document.
    """
    lines = (docs.where("doc_id is not null")
             .select(F.col("doc_id").cast("long").alias("doc_id"),
                     F.posexplode(F.split("text", "\n", -1)).alias("line", "content"))
             .select("doc_id", "line", line_key(F.col("content")).alias("key"))
             .where(F.length("key") >= min_length)
             .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "line"))
    order = ["h1", "h2", "doc_id", "line"]
    marks = kept(lines.repartitionByRange(*order).sortWithinPartitions(*order)
                 .mapInArrow(_mark_repeats, _MARKS), "repeated-lines")
    undecided = marks.where("open")
    # at most two lines per partition are open, so this table is as small as the number of partitions
    owners = undecided.groupBy("h1", "h2").agg(F.min("doc_id").alias("owner"))
    settled = undecided.join(F.broadcast(owners), ["h1", "h2"]).where("doc_id > owner")
    dropped = marks.where("not open").select("doc_id", "line").union(settled.select("doc_id", "line"))
    return (dropped.groupBy("doc_id").agg(F.collect_list("line").alias("lines"))
            .mapInArrow(_pack, "doc_id long, n_dropped long, keep binary"))


def _cut(batches):
    for batch in batches:
        texts, maps = batch.column("text").to_pylist(), batch.column("__keep").to_pylist()
        counts = []
        for i, text in enumerate(texts):
            counts.append((text or "").count("\n") + 1)
            if maps[i] is not None and text is not None:
                stay = np.unpackbits(np.frombuffer(zlib.decompress(maps[i]), np.uint8)).tolist()
                lines = text.split("\n")
                texts[i] = "\n".join([*compress(lines, stay), *lines[len(stay):]])
        columns = {n: batch.column(n) for n in batch.schema.names if n != "__keep"}
        columns |= {"text": pa.array(texts, batch.schema.field("text").type), "__lines": pa.array(counts, pa.int64())}
        yield pa.RecordBatch.from_pydict(columns)
    give_back_memory()


def without_repeated_lines(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, plus ``n_lines`` (before cutting) and ``n_dropped``.

    All other columns come back unchanged, except that columns named
    ``n_lines`` or ``n_dropped`` are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    maps = keep_bitmaps(docs, min_length).select(
        F.col("doc_id").alias("__doc"), F.col("n_dropped").alias("__dropped"), F.col("keep").alias("__keep"))
    joined = docs.join(maps, docs["doc_id"] == maps["__doc"], "left").drop("__doc")
    schema = T.StructType([f for f in joined.schema if f.name != "__keep"]).add("__lines", "long")
    return (joined.mapInArrow(_cut, schema)
            .select(*docs.columns, F.col("__lines").alias("n_lines"),
                    F.coalesce("__dropped", F.lit(0)).alias("n_dropped")))
