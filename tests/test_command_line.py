import datetime as dt
import os

import pytest

from fleetlens.__main__ import job_arguments, main
from fleetlens.operators import proximity
from fleetlens.plans import proximity_jobs
from fleetlens.sources.tables import position_history


def test_a_job_runs_with_given_arguments(spark, sf001, scratch):
    out = os.path.join(scratch, "out")
    main(["closest_positions", sf001, "--set", "latitude=60.2", "longitude=24.9", "n=5", "--out", out])
    want = proximity.closest_positions(position_history(spark, sf001), latitude=60.2, longitude=24.9, n=5)
    got = spark.read.parquet(out).select(*want.columns)
    assert got.count() == 5 and sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_argument_types():
    job = proximity_jobs.closest_positions_in_window
    noon = dt.datetime(2025, 5, 13, 12, tzinfo=dt.timezone.utc)
    assert job_arguments(job, ["start=2025-05-13T12:00", "end=2025-05-13T15:00+03:00", "n=7"]) == {"start": noon, "end": noon, "n": 7}
    for wrong in ("n", "radius=3", "n=x"):
        with pytest.raises(ValueError):
            job_arguments(job, [wrong])
