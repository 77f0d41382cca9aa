"""Batch jobs.

Each job is a function that takes a SparkSession and a ``source`` directory and returns its main
result. Jobs that also write tables or report metrics accept an ``output`` directory, which defaults
to a new directory under ``spark.checkpoint.dir``. ``sql/`` contains DuckDB queries that reproduce
the exact results as an independent check.
"""
