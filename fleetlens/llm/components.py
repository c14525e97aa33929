"""Connected components by alternating large-star and small-star steps.

Both steps only ever replace a link by one to a smaller neighbour, so the
number of links never grows and a node with very many neighbours needs no list
of them: its smallest neighbour comes from a partial aggregate.

Every step is stored before the next one reads it.  Each reads its input several
times, so a query over many steps would name the first ones over and over, and
planning it would take more memory than the links.  They are stored as files, because a
checkpoint hands on all that Spark has inferred about its rows, more with every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import kept


#: A node with more than this share of all links is handled without a shuffle; there are few of them.
_HOT = 1e-3
_LEAST_PARTS, _LINKS_OF_PART = 8, 250_000


def _with_target(links: DataFrame, target: DataFrame, count: int) -> DataFrame:
    """``links`` with ``to`` from ``target`` (``a``, ``to``, and how many links ``a`` has: ``n``)."""
    hot = target.where(F.col("n") > _HOT * count).select("a", "to")
    marked = links.join(F.broadcast(hot), "a", "left")
    rest = marked.where("to is null").drop("to").join(target.select("a", "to"), "a")
    return marked.where("to is not null").unionByName(rest)


def _large_star(links: DataFrame, count: int, parts: int) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("to"), F.count(F.lit(1)).alias("n"))
    moved = _with_target(both, kept(smallest.coalesce(parts), "smallest"), count).where("b > a")
    return kept(moved.select(F.col("b").alias("a"), F.col("to").alias("b")).coalesce(parts), "links")


def _small_star(links: DataFrame, count: int, parts: int) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = kept(links.groupBy("a").agg(F.min("b").alias("to"), F.count(F.lit(1)).alias("n")).coalesce(parts), "smallest")
    moved = _with_target(links, smallest, count).where("b <> to").select(F.col("b").alias("a"), F.col("to").alias("b"))
    return kept(moved.union(smallest.select("a", F.col("to").alias("b"))).coalesce(parts).distinct().coalesce(parts), "links")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``: integers), itself the smallest or not.

    ``component`` is the smallest node that can be reached.  Links may repeat
    and come in either direction; a link of a node to itself or to null adds
    nothing, and without links the result is empty.
    """
    links = kept(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = (links.count(), None)
    # steps are many and short: more tasks than the links need would only cost files
    parts = max(_LEAST_PARTS, state[0] // _LINKS_OF_PART)
    links = links.coalesce(parts)
    while True:
        links = _small_star(_large_star(links, state[0], parts), state[0], parts)
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
