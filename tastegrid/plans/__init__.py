"""Batch jobs. Each takes a SparkSession and the folder of input tables, and returns a DataFrame.

Jobs that write data take an ``output`` location for a ``Store``. If it is omitted, they write to
scratch storage that lasts for the lifetime of the application. Each ``*_sql`` module holds DuckDB
reference queries for the corresponding jobs, where they can be expressed in SQL. The tests compare
job output against these queries.
"""
