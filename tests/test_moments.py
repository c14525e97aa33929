"""Nearest vehicles at the time of asking, against one request after the other in plain Python."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import cleaning, moments
from fleetlens.operators.proximity import with_distance
from fleetlens.operators.requests import validate_proximity_requests
from fleetlens.plans import proximity_jobs
from fleetlens.sources.tables import feed_messages, proximity_requests


def _one_by_one(spark, asked, reports):
    rows = reports.collect()
    answers = {}
    for q in asked:
        standing = {}
        for r in rows:
            if r.received_at <= q.requested_at and r.timestamp <= q.requested_at:
                held = standing.get(r.vehicle_number)
                if held is None or (r.timestamp, r.id) > (held.timestamp, held.id):
                    standing[r.vehicle_number] = r
        if not standing:
            continue
        stood = spark.createDataFrame([(r.id, r.latitude, r.longitude) for r in standing.values()], "id long, latitude double, longitude double")
        near = with_distance(stood, latitude=q.latitude, longitude=q.longitude).orderBy("distance", "id").limit(min(q.n, 10_000)).collect()
        by_id = {r.id: r for r in standing.values()}
        for i, x in enumerate(near):
            r = by_id[x.id]
            answers[q.request_id, i + 1] = (r.vehicle_number, r.route_number, pytest.approx(x.distance, abs=1e-3),
                                            pytest.approx((q.requested_at - r.timestamp).total_seconds() * 1000))
    return answers


def _answers(df):
    return {(r.request_id, r.rank): (r.vehicle_number, r.route_number, r.distance, r.milliseconds_ago) for r in df.collect()}


def test_answers_equal_those_found_one_by_one(spark, odd):
    requests = proximity_requests(spark, odd)
    asked = (validate_proximity_requests(requests).where("error is null")
             .join(requests.select("request_id", "requested_at"), "request_id").collect())
    reports = cleaning.clean_feed(feed_messages(spark, odd)).where("reason is null").checkpoint()
    assert _answers(proximity_jobs.answer_requests_at_their_time(spark, odd)) == _one_by_one(spark, asked, reports)


def test_late_reports_and_later_messages(spark):
    # positions made up for the test
    def at(second):
        return dt.datetime(2025, 5, 6, 23, 59, 50, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)
    rows = [(1, "a", 60.0, 25.0, 0, 1), (2, "a", 60.1, 25.0, 8, 9), (3, "a", 60.2, 25.0, 4, 12), (4, "a", 60.3, 25.0, 20, 14),
            (5, "b", 60.0, 25.001, 0, 1), (6, "b", 60.05, 25.0, 9, 9), (7, "b", 60.05, 25.0, 9, 9), (8, "c", -10.0, 180.0, 0, 100_000),
            (9, "d", 60.0, -179.9, 3, 3)]
    reports = spark.createDataFrame([(i, "1", v, la, lo, at(happened), at(arrived)) for i, v, la, lo, happened, arrived in rows],
                                    "id long, route_number string, vehicle_number string, latitude double, longitude double, "
                                    "timestamp timestamp, received_at timestamp")
    moments_asked = [0, 1, 3, 8, 9, 12, 14, 19, 20, 99_999, 100_000, 9_000_000]
    asked = spark.createDataFrame([(100 * n + k, at(s), la, lo, n) for k, s in enumerate(moments_asked) for n in (1, 3)
                                   for la, lo in [(60.0, 25.0)]] + [(1000, at(50), 60.0, 180.0, 2)],
                                  "request_id long, requested_at timestamp, latitude double, longitude double, n long")
    got = _answers(moments.nearest_at_their_time(asked, reports))
    assert got == _one_by_one(spark, asked.collect(), reports)
    early = asked.where(F.col("requested_at") < F.lit(at(15)))
    known = _answers(moments.nearest_at_their_time(early, reports.where(F.col("received_at") < F.lit(at(15)))))
    assert known == {key: got[key] for key in known} and known


def test_reports_are_made_once(spark, odd, scratch):
    """Cleaning the feed costs more than the search, so the search must not ask for it again."""
    def marked(batches):
        open(os.path.join(scratch, uuid.uuid4().hex), "w").close()
        yield from batches

    requests = proximity_requests(spark, odd)
    asked = (validate_proximity_requests(requests).where("error is null")
             .join(requests.select("request_id", "requested_at"), "request_id"))
    reports = cleaning.clean_feed(feed_messages(spark, odd)).where("reason is null").checkpoint().coalesce(1)
    assert moments.nearest_at_their_time(asked, reports.mapInArrow(marked, reports.schema)).count() > 0
    assert len(os.listdir(scratch)) == 1
