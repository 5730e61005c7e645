"""fareway: monthly taxi-trip loading and analytics on Spark.

The package reads monthly trip files (gzip CSV or Parquet) into typed tables,
refreshes them in full or loads them incrementally with row fingerprints,
file lineage and an insert-only merge, backfills ranges of months, follows a
landing folder as a stream, profiles tables and files, and answers questions
about distance, revenue, tips and zones.

Sub-packages:

* ``functions`` -- column expressions (typing, fingerprints, calendar, money).
* ``sources``   -- readers for CSV, Parquet, landing folders and remote files.
* ``sinks``     -- table writes: replace, append, staging, insert-only merge, JDBC.
* ``operators`` -- reusable DataFrame operators (filters, joins, top-k, profiling,
  graph iterations).
* ``plans``     -- the named jobs and reports, each ``(spark, folder) -> DataFrame``.
* ``streaming`` -- Structured Streaming jobs over arriving monthly files.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
