"""Fixed schemas of the stored tables and of the decoded report.

Tables are always read with these schemas, never inferred, so a malformed or
unexpected file fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

# One landed feed message: the topic it arrived on and its raw JSON text.
FEED_MESSAGES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

# One stored position report.
POSITIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("route_number", T.StringType()),
    T.StructField("vehicle_number", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType()),
])

POSITION_COLUMNS = [f.name for f in POSITIONS.fields]

# Running speed totals, one row per route.
ROUTE_SUMMARY = T.StructType([
    T.StructField("route_number", T.StringType()),
    T.StructField("total_speed", T.DoubleType()),
    T.StructField("count", T.LongType()),
    T.StructField("average_speed", T.DoubleType()),
])

SUMMARY_COLUMNS = [f.name for f in ROUTE_SUMMARY.fields]

# Raw arguments of nearest-report and nearest-vehicle requests.
PROXIMITY_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("n", T.StringType()),
])

# Raw arguments of requests to capture the feed for a number of seconds.
CAPTURE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("duration", T.StringType()),
])

# The six report fields picked from the payload's VP object, all as text:
# route (desi), vehicle (veh), event time (tst), speed (spd), latitude (lat)
# and longitude (long).
REPORT_FIELDS = ["desi", "veh", "tst", "spd", "lat", "long"]

VP_OBJECT = T.StructType([T.StructField(name, T.StringType()) for name in REPORT_FIELDS])

TABLE_SCHEMAS = {
    "feed_messages": FEED_MESSAGES,
    "position_history": POSITIONS,
    "route_summary": ROUTE_SUMMARY,
    "proximity_requests": PROXIMITY_REQUESTS,
    "capture_requests": CAPTURE_REQUESTS,
}
