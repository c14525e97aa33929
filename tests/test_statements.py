"""Each job against the SQL statement of its result, run in DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from fleetlens.plans import (cleaning_jobs, daily_jobs, ingest_jobs, map_jobs, proximity_jobs, source_jobs,
                             speed_jobs, summary_jobs)
from fleetlens.streaming import jobs as stream_jobs

TABLES = ["feed_messages", "position_history", "route_summary", "proximity_requests", "capture_requests"]

PAIRS = {
    "filter_journey_topic": (cleaning_jobs.filter_journey_topic, cleaning_jobs.JOURNEY_TOPIC_SQL),
    "enforce_key_width": (cleaning_jobs.enforce_key_width, cleaning_jobs.KEY_WIDTH_SQL),
    "parse_report_time": (cleaning_jobs.parse_report_time, cleaning_jobs.REPORT_TIME_SQL),
    "coerce_measures": (cleaning_jobs.coerce_measures, cleaning_jobs.COERCED_MEASURES_SQL),
    "rejected_messages": (cleaning_jobs.rejected_messages, cleaning_jobs.REJECTED_MESSAGES_SQL),
    "reject_reason_counts": (cleaning_jobs.reject_reason_counts, cleaning_jobs.REJECT_REASON_COUNTS_SQL),
    "audit_position_history": (cleaning_jobs.audit_position_history, cleaning_jobs.HISTORY_AUDIT_SQL),
    "clean_position_history": (cleaning_jobs.clean_position_history, cleaning_jobs.CLEAN_HISTORY_SQL),
    "ingest_feed_batch": (ingest_jobs.ingest_feed_batch, cleaning_jobs.ACCEPTED_REPORTS_SQL),
    "ingest_feed_stream": (stream_jobs.ingest_feed_stream, cleaning_jobs.ACCEPTED_REPORTS_SQL),
    "geofence_speeds_from_feed": (ingest_jobs.geofence_speeds_from_feed, ingest_jobs.GEOFENCE_FROM_FEED_SQL),
    "route_averages_after_ingest": (ingest_jobs.route_averages_after_ingest,
                                    ingest_jobs.AVERAGES_AFTER_INGEST_SQL),
    "append_to_history": (ingest_jobs.append_to_history, ingest_jobs.HISTORY_AFTER_APPEND_SQL),
    "read_feed_messages": (source_jobs.read_feed_messages, source_jobs.FEED_MESSAGES_SQL),
    "capture_window": (source_jobs.capture_window, source_jobs.CAPTURE_WINDOW_SQL),
    "scan_history_window": (source_jobs.scan_history_window, source_jobs.HISTORY_WEEK_SQL),
    "distance_to_point": (proximity_jobs.distance_to_point, proximity_jobs.DISTANCE_TO_OFFICE_SQL),
    "within_radius": (proximity_jobs.within_radius, proximity_jobs.WITHIN_OFFICE_RADIUS_SQL),
    "closest_approach_per_vehicle": (proximity_jobs.closest_approach_per_vehicle,
                                     proximity_jobs.CLOSEST_APPROACH_TO_OFFICE_SQL),
    "closest_positions": (proximity_jobs.closest_positions, proximity_jobs.CLOSEST_POSITIONS_TO_OFFICE_SQL),
    "closest_vehicles": (proximity_jobs.closest_vehicles, proximity_jobs.CLOSEST_VEHICLES_TO_OFFICE_SQL),
    "closest_route_vehicles": (proximity_jobs.closest_route_vehicles,
                               proximity_jobs.CLOSEST_ROUTE_VEHICLES_TO_OFFICE_SQL),
    "closest_positions_in_window": (proximity_jobs.closest_positions_in_window,
                                    proximity_jobs.CLOSEST_POSITIONS_IN_WEEK_SQL),
    "validate_proximity_requests": (proximity_jobs.validate_proximity_requests,
                                    proximity_jobs.VALIDATED_REQUESTS_SQL),
    "stream_closest_approach": (stream_jobs.stream_closest_approach, proximity_jobs.CLOSEST_APPROACH_TO_OFFICE_SQL),
    "max_speed_per_observation": (speed_jobs.max_speed_per_observation, speed_jobs.MAX_SPEED_PER_OBSERVATION_SQL),
    "max_speed_per_vehicle": (speed_jobs.max_speed_per_vehicle, speed_jobs.MAX_SPEED_PER_VEHICLE_SQL),
    "order_by_max_speed": (speed_jobs.order_by_max_speed, speed_jobs.ORDER_BY_MAX_SPEED_SQL),
    "filter_routes": (speed_jobs.filter_routes, speed_jobs.FILTER_METRO_ROUTES_SQL),
    "report_age": (speed_jobs.report_age, speed_jobs.REPORT_AGE_SQL),
    "geofence_max_speeds": (speed_jobs.geofence_max_speeds, speed_jobs.GEOFENCE_MAX_SPEEDS_SQL),
    "geofence_vehicle_max_speeds": (speed_jobs.geofence_vehicle_max_speeds,
                                    speed_jobs.GEOFENCE_VEHICLE_MAX_SPEEDS_SQL),
    "stream_geofence_max_speeds": (stream_jobs.stream_geofence_max_speeds, speed_jobs.GEOFENCE_MAX_SPEEDS_SQL),
    "route_average_recompute": (summary_jobs.route_average_recompute, summary_jobs.ROUTE_TOTALS_SQL),
    "rebuild_route_summary": (summary_jobs.rebuild_route_summary, summary_jobs.ROUTE_TOTALS_SQL),
    "merge_route_summary": (summary_jobs.merge_route_summary, summary_jobs.MERGE_HISTORY_INTO_SUMMARY_SQL),
    "stream_route_summary": (stream_jobs.stream_route_summary, summary_jobs.MERGE_HISTORY_INTO_SUMMARY_SQL),
    "read_route_averages": (summary_jobs.read_route_averages, summary_jobs.STORED_ROUTE_AVERAGES_SQL),
    "reconcile_route_summary": (summary_jobs.reconcile_route_summary,
                                summary_jobs.RECONCILE_SUMMARY_WITH_HISTORY_SQL),
    "ingest_feed_by_day": (daily_jobs.ingest_feed_by_day, daily_jobs.AVERAGES_BY_DAY_SQL),
    "replace_incomplete_days": (daily_jobs.replace_incomplete_days, daily_jobs.REPLACED_DAYS_SQL),
    "compact_position_history": (daily_jobs.compact_position_history, ingest_jobs.HISTORY_AFTER_APPEND_SQL),
    "refresh_daily_route_speeds": (daily_jobs.refresh_daily_route_speeds, daily_jobs.DAILY_ROUTE_SPEEDS_SQL),
    "feed_health_report": (daily_jobs.feed_health_report, daily_jobs.FEED_HEALTH_SQL),
    "live_fleet_positions": (stream_jobs.live_fleet_positions, stream_jobs.NEWEST_REPORT_PER_VEHICLE_SQL),
    "speed_map": (map_jobs.speed_map, map_jobs.SPEED_MAP_SQL),
    "stream_office_visits": (stream_jobs.stream_office_visits, stream_jobs.OFFICE_VISITS_SQL),
    "export_results_json": (summary_jobs.export_results_json, summary_jobs.EXPORTED_ROUTE_AVERAGES_SQL),
}


def _value(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        v = v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _rows(records):
    rows = [tuple(_value(x) for x in r) for r in records]
    return sorted(rows, key=lambda r: tuple((x is None, round(x, 3) if isinstance(x, float) else str(x))
                                            for x in r))


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and not isinstance(a, str) and not isinstance(b, str) \
            and math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6) or a == b
    return a == b


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_statement(spark, small, name):
    job, sql = PAIRS[name]
    result = job(spark, small)
    got = _rows(result.collect())
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{small}/{table}.parquet')")
    relation = con.sql(sql)
    assert list(relation.columns) == result.columns
    want = _rows(relation.fetchall())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_close(x, y) for x, y in zip(g, w)), (g, w)
