"""Built-in queries that run the library against a directory of exported tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write use a new directory under
``spark.checkpoint.dir``, then read back and return the output. Dates and ranges default to the January 2024 exports
and can be overridden with keyword arguments. ``sql/`` contains DuckDB reference implementations of most queries.
"""
