"""matchbook: invoice-reconciliation analytics on Apache Spark.

The package turns raw invoice records, transaction-match opinions, exchange-rate
quotes and fetched API pages into staged tables, data-quality reports and
reconciliation marts.  Every step is a function over Spark DataFrames or Columns,
so Catalyst sees one plan per result and Spark distributes the work.

Layout:

* ``functions``  -- Column-level helpers (keys, rounding, calendar parts, money).
* ``operators``  -- reusable DataFrame operators (latest row per key, as-of
  lookups, interval expansion, data checks, connected components, sketches).
* ``sources``    -- readers and writers: tables, CSV, seeds, paged API bodies.
* ``plans``      -- the invoice-specific staging, marts, reports and refresh job.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
* ``jobs``       -- one entry point per report, taking ``(spark, data_dir)``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
