"""Retail order warehouse on Spark.

Layers:

* ``sources``   - reading feeds and lake tables, high-water marks, schema checks, writing tables.
* ``functions`` - column expressions shared by the operators (text cleaning, hashing, ratios).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks: deduplication, cleansing, merges,
  star schema, KPIs, cohorts, RFM, data quality, run reporting and reconciliation.
* ``plans``     - jobs that read a source folder, compose operators, write the lake and return
  the result as a ``DataFrame``.
* ``streaming`` - Structured Streaming variants of ingestion and upserts.

Every operator uses built-in Spark expressions and takes time (``as_of``, ``now``) as an
argument, so that results are reproducible.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
