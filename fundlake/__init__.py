"""Mutual-fund price analytics on Spark.

The package turns daily NAV feed snapshots, stored price histories and landed
history-service responses into deduplicated histories, trailing returns and
validated, upserted publish tables. Every job is a composition of DataFrame
operations; nothing loops over funds on the driver.

Subpackages:

* ``functions`` – column expressions (parsing, normalisation, return maths).
* ``sources`` / ``sinks`` – readers and writers for feeds, histories, payloads,
  master lists, reports and relational tables.
* ``operators`` – the keyed DataFrame operators (universe selection, history
  upkeep, returns, publishing, rule checks, analytics).
* ``plans`` – end-to-end jobs and the per-table-directory entry functions.
* ``streaming`` – Structured Streaming versions of the daily increment.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
