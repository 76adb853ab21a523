"""Queries that compute each result directly from raw exports, as functions of ``(spark, folder)``.

The folder contains the exports under their standard names, such as ``markets.parquet``. Each query
builds its own intermediate tables, and any job it runs writes to a new folder under
``spark.checkpoint.dir``. To save and reuse tables, run the jobs in ``settlecast.plans`` instead.

Queries that can be expressed in plain SQL have an equivalent file of the same name in ``sql``.
"""
