"""Standard parameters of the jobs.

Results that depend on the clock (report ages) are computed at a fixed
reference time so that a rerun gives the same rows; the geofence and the
nearest-vehicle questions are asked about the office.
"""

import datetime as dt

from fleetlens.operators.proximity import DEFAULT_N
from fleetlens.operators.speeds import GEOFENCE_RADIUS_M, METRO_ROUTES, OFFICE_LATITUDE, OFFICE_LONGITUDE

UTC = dt.timezone.utc

__all__ = ["AS_OF", "CAPTURE_SECONDS", "CAPTURE_START", "DEFAULT_N", "GEOFENCE_RADIUS_M",
           "LIVE_CAPTURE_SECONDS", "METRO_ROUTES", "OFFICE_LATITUDE", "OFFICE_LONGITUDE", "UTC",
           "WINDOW_END", "WINDOW_START", "sql_timestamp"]

# Reference time for ages: just after the stored weeks of reports.
AS_OF = dt.datetime(2025, 6, 3, 0, 0, 0, tzinfo=UTC)

# A week-long event-time window for windowed scans and nearest reports.
WINDOW_START = dt.datetime(2025, 5, 12, 0, 0, 0, tzinfo=UTC)
WINDOW_END = dt.datetime(2025, 5, 19, 0, 0, 0, tzinfo=UTC)

# A three-day arrival-time window for bounded captures.
CAPTURE_START = dt.datetime(2025, 5, 12, 0, 0, 0, tzinfo=UTC)
CAPTURE_SECONDS = 3 * 86400.0

# Wall-clock seconds a live capture listens to the feed.
LIVE_CAPTURE_SECONDS = 20.0


def sql_timestamp(value: dt.datetime) -> str:
    """A UTC timestamp literal for SQL text."""
    return f"TIMESTAMPTZ '{value.astimezone(UTC).strftime('%Y-%m-%d %H:%M:%S.%f')}+00'"
