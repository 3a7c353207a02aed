"""Batch jobs.

Each job takes a SparkSession and the input table directory and returns its result. Jobs that
write data also accept an ``output`` directory, which defaults to a new scratch directory.
The ``sql`` directory contains equivalent plain SQL queries, which the tests run on DuckDB.
"""
