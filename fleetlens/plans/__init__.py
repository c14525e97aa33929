"""End-to-end jobs.

Each job module exposes functions of ``(spark, tables_dir)`` that read the
stored tables from one folder, run an operator with its standard parameters
and return the result as a DataFrame.  Jobs that write (ingest, snapshots,
exports, streams) write below a fresh folder from :func:`fleetlens.config.work_dir`
and return what they wrote, read back.
"""
