"""Batch jobs and reports that read tables, apply operators and publish any changes.

A job is a function of ``(spark, data_dir)`` that returns its result as a DataFrame. Jobs that
write take an ``output_dir``, which defaults to a new scratch directory. Each ``*_sql`` module
holds DuckDB reference queries used to test the corresponding job module.
"""
