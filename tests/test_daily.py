import math
import os
from collections import defaultdict

from fleetlens.operators import cleaning, trips
from fleetlens.plans import daily_jobs, ingest_jobs
from fleetlens.sources.tables import position_history


def _metres(a, b):
    """Distance on a sphere; within 1% of the one on the ellipsoid."""
    la, lo, lb, lp = map(math.radians, (a.latitude, a.longitude, b.latitude, b.longitude))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def _trips_one_by_one(rows, gap_s, jump_m):
    vehicles = defaultdict(dict)
    for r in sorted(rows, key=lambda r: -r.id):
        vehicles[r.route_number, r.vehicle_number][r.timestamp] = r
    found = {}
    for vehicle, reports in vehicles.items():
        reports = [reports[t] for t in sorted(reports)]

        def near(i, j):
            return 0 <= j < len(reports) and abs((reports[i].timestamp - reports[j].timestamp).total_seconds()) <= gap_s
        steps = [[_metres(reports[i], reports[j]) for j in (i - 1, i + 1) if near(i, j)] for i in range(len(reports))]
        trip = []
        for r in [r for r, s in zip(reports, steps) if not s or min(s) <= jump_m] + [None]:
            if trip and (r is None or (r.timestamp - trip[-1].timestamp).total_seconds() > gap_s):
                found[(*vehicle, trip[0].timestamp)] = (trip[-1].timestamp, len(trip), max(x.speed for x in trip),
                                                        sum(map(_metres, trip, trip[1:])))
                trip = []
            trip.append(r)
    return found


def test_trips_equal_those_cut_one_by_one(spark, sf001):
    clean = cleaning.clean_position_history(position_history(spark, sf001))
    rows = clean.collect()
    for gap_s in (600, 100_000):  # the longer gap joins reports over several days
        want = _trips_one_by_one(rows, gap_s, 50_000)
        got = {(r.route_number, r.vehicle_number, r.started_at): r for r in trips.vehicle_trips(clean, gap_s=gap_s).collect()}
        assert got.keys() == want.keys()
        for key, (ended_at, reports, max_speed, length) in want.items():
            r = got[key]
            assert (r.ended_at, r.reports, r.max_speed) == (ended_at, reports, max_speed)
            assert math.isclose(r.length_m, length, rel_tol=0.01, abs_tol=1)


def test_loading_the_days_again_changes_nothing(spark, odd, scratch):
    def rows():
        return sorted(map(repr, daily_jobs.ingest_feed_by_day(spark, odd, scratch).collect()))
    first = rows()
    files = sorted(name for _, _, names in os.walk(scratch) for name in names)
    assert rows() == first
    assert sorted(name for _, _, names in os.walk(scratch) for name in names) == files


def test_jobs_share_a_given_store(spark, odd, scratch):
    stored = ingest_jobs.ingest_feed_batch(spark, odd, scratch).count()
    assert stored > 0
    assert ingest_jobs.ingest_feed_batch(spark, odd, scratch).count() == stored
    ingest_jobs.route_averages_after_ingest(spark, odd, scratch).count()
    assert len([name for name in os.listdir(os.path.join(scratch, "log")) if name.endswith(".json") and name[0] != "."]) == 1
