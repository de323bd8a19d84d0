"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The data directory contains the input tables as ``<name>.parquet``. Queries that write data accept a
dedicated ``output`` directory, which defaults to a new one under the cluster's shared directory.
Writes are idempotent: rerunning a query on the same directories creates no duplicates.

The ``.sql`` files next to the queries are their DuckDB equivalents; the tests compare the results.
"""
