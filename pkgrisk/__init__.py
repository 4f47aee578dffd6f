"""Package risk assessment and scoring on Spark.

The library turns package listings and evidence tables (downloads, issues,
release notes, coverage uploads) into per-metric assessments, combines them
into weighted risk scores, publishes dated snapshots to a Parquet catalog and
answers catalog questions: percentiles, ranks, trends, comparisons between
runs, repositories and weight schemes.

Layout:

* ``functions``  -- Column expressions shared by every job (names, versions,
  dates, metric scores, distributed cumulative counts).
* ``sources``    -- readers and cleaners of raw inputs (index text, listings,
  downloads, issue events, coverage uploads).
* ``operators``  -- DataFrame-to-DataFrame operators (assessment, scoring,
  cleanup, catalog, history, reports, dependencies).
* ``plans``      -- whole runs composed from operators (snapshot builds).
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
* ``jobs``       -- one function ``(spark, root, **params)`` per query that
  reads the tables under ``root`` and returns the result DataFrame.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]

#: Version of this library, stamped on the snapshots it scores.
__version__ = "0.1.0"
