"""Predefined jobs and reports over a folder of input tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame, and most also accept
``settings``. Queries that write output read it back and return it. They write to ``folder``, which
later runs can reuse, or by default to a new folder under ``spark.checkpoint.dir``.
"""
