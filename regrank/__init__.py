"""regrank: Spark jobs for periodic regulatory complaint rankings.

The package loads raw extracts of a regulator's public complaint rankings
(bank complaints, ombudsman scores, consortium complaints, irregularity
files and methodology documents), types and deduplicates them, and builds
rankings, annual summaries, risk tiers and data-quality reports.

Layout:

* ``functions``  -- Column -> Column helpers (text cleaning, number parsing,
  rates, risk tiers).
* ``operators``  -- DataFrame -> DataFrame building blocks (latest-row
  deduplication, skew-safe row numbering, top-n, reconciliation, quality
  profiles, connected components).
* ``sources``    -- readers for the raw tables, HTTP response logs and
  landed files (CSV bodies parsed on the executors).
* ``plans``      -- the raw, typed and analytic tables, each as a function of
  ``(spark, root)`` that returns a DataFrame, plus writers.
* ``streaming``  -- Structured Streaming versions of the file log and the
  typed complaint table.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
