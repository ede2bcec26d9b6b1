"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables in :mod:`paylens.sources.catalog`. Queries that write output use a
new directory under ``spark.checkpoint.dir``; call the underlying job to choose the location.

Each query module has a ``*_sql`` counterpart with independent DuckDB reference implementations
for the results that can be reproduced exactly. The tests compare the two.
"""
