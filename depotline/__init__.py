"""depotline: commerce and logistics data jobs on Apache Spark.

The package turns landed JSON Lines files and the append-only Bronze history of
customers, products, warehouses and orders into serving tables, shipping
estimates, audits, reports and dashboard figures.  Every job is a DataFrame,
Spark SQL or Structured Streaming plan, so the same code runs on a laptop and on
a large cluster.

Layout:

- ``functions``: column expressions (money text, great-circle distance, JSON line
  checks, report formatting, UTC calendar helpers).
- ``operators``: DataFrame-to-DataFrame building blocks (current row per key,
  version sequences, skew-aware joins, keyed merges, graph and clustering loops).
- ``sources``: table readers, data generators and file exports.
- ``plans``: the named jobs, each taking ``(spark, tables_dir)``.
- ``streaming``: Bronze ingestion and the continuously updated jobs.
"""

__version__ = "0.1.0"
