"""relnorm: turn raw spreadsheet exports into clean, related tables with Spark.

The package is organised by role:

* ``relnorm.functions`` - column expressions (trimming, strict parsing, packed lists);
* ``relnorm.operators`` - DataFrame operators (dense keys, latest row per key,
  dimension extraction and lookup, change tracking);
* ``relnorm.sources``   - readers with declared schemas, raw-line splitting;
* ``relnorm.sinks``     - a versioned Parquet table store with append ledgers;
* ``relnorm.plans``     - the shop migration, reports, checks and history jobs;
* ``relnorm.streaming`` - Structured Streaming versions of the order jobs.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
