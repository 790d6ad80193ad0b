"""Road-event feed analytics on Apache Spark.

The package turns repeated JSON snapshots of a road-event feed (roadwork, closures, incidents) into a typed,
day-partitioned and duplicate-free event history, derives fact, latest-state and report tables from it, and
serves dashboard aggregates, feed profiles, data-quality checks and message streams.  Everything is expressed
with the DataFrame API so Catalyst plans it and the same functions serve batch and Structured Streaming jobs.

Layout:

* ``functions``  column expressions (keys, time conversions, labels, JSON text helpers)
* ``sources``    readers and writers for the feed, the lake, the raw table, archives and topics
* ``operators``  DataFrame -> DataFrame building blocks (snapshots, typed load, dedup, messages, checks)
* ``plans``      composite jobs: models, dashboards, ingest, model builds, publishing
* ``streaming``  Structured Streaming versions of the ingest, dedup, publish, refresh and decode jobs
* ``jobs``       one ready-to-run function per job, taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
