"""Predefined queries. Each is a function that takes ``(spark, data_dir)`` and runs one job on the input tables.

Queries that write data, such as streaming and table maintenance jobs, write to a new directory under
``spark.checkpoint.dir`` and return the output read back from it.
"""
