"""ferry: keep warehouse tables in step with a relational source, on Spark.

The package copies source tables into catalog tables day by day: it checks that
a source table exists, clones its schema, loads its history once and then
appends each closed day, recording every attempt in an append-only load
ledger.  Everything is expressed with Spark's DataFrame, SQL, JDBC, catalog and
Structured Streaming APIs, so the same code runs on a laptop and on a cluster.

Layout:

* ``functions``  – Column expressions (load windows, name rules, type mapping).
* ``sources``    – where rows come from: a JDBC database or a Parquet folder.
* ``sinks``      – where rows go: warehouse tables, the ledger, delimited text.
* ``operators``  – DataFrame-to-DataFrame steps (windows, manifests, ledger
  reports, landed-text readers, split planning, profiling).
* ``plans``      – end-to-end dataflows: single-table and manifest syncs.
* ``streaming``  – Structured Streaming versions of the ledger reports.
* ``jobs``       – ready-made jobs over a folder of source and state tables.
"""

__version__ = "0.1.0"
