"""fathom: tabular preparation, exploration and clustering on Spark.

The library turns raw property, customer and measurement tables into cleaned
extracts, statistical findings and clusters.  Every operator is a function from
DataFrame to DataFrame (or to a small parameter table) built from Spark SQL and
MLlib expressions, so Catalyst can prune, push down and fuse the work.

Layout:

- ``fathom.functions``: column expressions (missing-value tests, code mapping,
  split hashes) and distribution tails for p-values.
- ``fathom.operators``: relational steps, exact and approximate quantiles,
  profiling, cleaning, feature preparation, statistical tests, clustering and
  distribution summaries.
- ``fathom.sources``: parquet tables, CSV, JDBC, stored extracts with upserts,
  and validated loads.
- ``fathom.streaming``: incremental maintenance of sale summaries.
- ``fathom.plans``: the end-to-end jobs, each a function of a SparkSession and
  a folder of input tables.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
