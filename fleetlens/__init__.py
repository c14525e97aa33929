"""fleetlens: vehicle-position analytics on Apache Spark.

The library turns a landed feed of JSON position reports into a clean,
append-only position history, keeps per-route average speeds current without
rescanning that history, answers nearest-report and nearest-vehicle questions
for points on the map, and reports top speeds inside a circular geofence.

Every operator is a function from DataFrame to DataFrame built from Spark SQL
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and keeps the work inside whole-stage code generation.

Subpackages:

* ``functions``  column expressions: geodesic distance, strict number and time
  parsing, payload decoding.
* ``sources``    readers and writers: the landed feed, the position history,
  route summary snapshots and JSON exports.
* ``operators``  cleaning, proximity, speed and summary operators.
* ``plans``      end-to-end jobs over a folder of tables.
* ``streaming``  the same jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
