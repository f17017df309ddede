"""wayfarer: transit-telemetry and data-engineering jobs on Apache Spark.

The package turns raw vehicle GPS readings, stop-event pages, stored HTTP
payloads and tabular files into validated, analysis-ready tables. Every job is
a declarative DataFrame plan, so Catalyst prunes columns, pushes filters into
the Parquet scans and picks join strategies; Python runs on executors only
where a fetch transport or per-group streaming state needs it.

Layout:

- ``functions``: ``Column -> Column`` helpers (parsing, timestamps, text, hashing).
- ``operators``: ``DataFrame -> DataFrame`` building blocks (rules, sequences,
  relational steps, statistics, significance tests, synthesis).
- ``sources`` / ``sinks``: readers for tables, JSON payloads and HTML pages, and
  replay-safe writers (dated archives, insert-if-absent, bulk loads).
- ``plans``: the named jobs, each a function of ``(spark, root)`` where ``root``
  is the folder holding the input tables as ``<name>.parquet``.
- ``streaming``: Structured Streaming versions of the loading jobs.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming", "session"]
