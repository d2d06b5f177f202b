"""Predefined jobs that run on the standard tables.

Every job is called as ``job(spark, data_dir)`` and returns a DataFrame. Jobs that also write tables
take a third argument, ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``sql`` directory contains brute-force DuckDB reference queries for many results, used only by the tests.
"""
