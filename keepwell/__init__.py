"""keepwell: keeping an operational data warehouse correct, as Spark DataFrame jobs.

The package loads report files and landed API responses, applies restating and
incremental loads, merges and deduplicates records, reconciles replicas with
their sources, suggests corrections for mistyped references, rolls up billing
and telemetry, and reports on data quality, freshness and availability.

Layout:

* ``functions``  - Column expressions (parsing, normalising, distances).
* ``operators``  - table operators: loads and merges, joins, rollups, checks.
* ``sources``    - readers and writers for tables, report files and pages.
* ``plans``      - the jobs of each business domain, built from the operators.
* ``streaming``  - Structured Streaming forms of the repeating jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
