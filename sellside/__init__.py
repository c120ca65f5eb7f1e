"""sellside: marketplace listing analytics on Spark.

The package turns a seller's raw listing data (stored listings, landed export
files, inventory reports, offer lookups, change requests and remote write
results) into typed tables, bulk table changes, reports and reconciliations.
Every job is a DataFrame transformation built from Spark's own column
functions, so Catalyst plans it and the work spreads over the cluster.

Layout:

* ``sources``   - table loading, in-cell CSV parsing, JSON scans and sinks.
* ``functions`` - column expressions: numbers, dates, statuses, keys, money.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - whole jobs of the form ``job(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the continuous jobs.
"""

__all__ = ["schema", "session"]
