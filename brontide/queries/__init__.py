"""Predefined queries over a data folder, each a function of ``(spark, data_dir)``.

A query selects the tables and parameters, calls an operator or a job, and returns the result. Jobs
write to a new warehouse in the shared checkpoint folder. The ``sql`` folder holds independent
DuckDB reference implementations of most queries, and the tests compare the results.
"""
