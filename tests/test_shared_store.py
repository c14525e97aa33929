"""Ingest, rebuild and reads of the averages over one store."""

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import cleaning, summary
from fleetlens.plans import summary_jobs
from fleetlens.plans.ingest import IngestStore, ingest_batch
from fleetlens.schemas import POSITION_COLUMNS
from fleetlens.sources.tables import feed_messages, position_history, route_summary


def _averages(df):
    return {r.route_number: r.average_speed for r in df.collect()}


def _same(got, want):
    got, want = _averages(got), _averages(want)
    assert {k for k, x in got.items() if x is None} == {k for k, x in want.items() if x is None}
    known = [{k: x for k, x in side.items() if x is not None} for side in (got, want)]
    assert known[0] == pytest.approx(known[1], rel=1e-9, nan_ok=True)


def test_averages_follow_every_step(spark, sf001, scratch):
    messages, start, store = feed_messages(spark, sf001), route_summary(spark, sf001), IngestStore(scratch)
    halves = [messages.where(F.col("id") % 2 == i) for i in (0, 1)]
    accepted = [cleaning.accepted_positions(cleaning.clean_feed(x)).select(*POSITION_COLUMNS) for x in halves]

    def read():
        return summary_jobs.read_route_averages(spark, sf001, scratch)

    _same(read(), start)
    assert ingest_batch(halves[0], start, store, 1)
    _same(read(), summary.merge_route_summary(start, accepted[0]))
    assert ingest_batch(halves[1], start, store, 2)
    both = summary.merge_route_summary(start, accepted[0].union(accepted[1]))
    _same(read(), both)
    assert not ingest_batch(halves[1], start, store, 2)
    _same(read(), both)

    history = position_history(spark, sf001).select(*POSITION_COLUMNS).union(accepted[0]).union(accepted[1])
    for _ in range(2):
        summary_jobs.rebuild_route_summary(spark, sf001, scratch)
        _same(read(), summary.route_totals(history))
    assert not ingest_batch(halves[1], start, store, 2)
    assert ingest_batch(halves[0], start, store, 3)
    _same(read(), summary.route_totals(history.union(accepted[0])))


def test_merging_a_batch_again_changes_nothing(spark, sf001, scratch):
    want = summary.merge_route_summary(route_summary(spark, sf001), position_history(spark, sf001))
    for _ in range(2):
        _same(summary_jobs.merge_route_summary(spark, sf001, scratch), want)
    _same(summary_jobs.read_route_averages(spark, sf001, scratch), want)
