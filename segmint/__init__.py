"""Rule-driven audience segmentation on Spark.

Given customer-profile snapshots and a catalog of segment rules (SQL predicates
stored as text), the library works out which recipient belongs to which segment
in a single projection over the snapshot, limits the loyalty pass to the rules
that published campaigns reach, writes the result as Parquet and keeps an audit
trail of each run.

Layout:

- ``sources``   reading tables (Parquet folders, JDBC), catalog loads, sinks
- ``functions`` column-level helpers (segment strings, locales, paths, clocks)
- ``operators`` DataFrame-to-DataFrame building blocks (rules, evaluation,
  membership rows, campaigns, control tables, sketches, graphs)
- ``plans``     end-to-end jobs and reports built from the operators
- ``streaming`` Structured Streaming versions of the membership and run-log jobs
"""

from segmint.settings import RunSettings

__all__ = ["RunSettings"]
