"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` plus optional keyword arguments and returns a DataFrame. Queries that write
data accept an ``output`` path, which defaults to a temporary directory that exists for the lifetime of the
application. If the result can be expressed in SQL, a ``NAME_SQL`` constant next to the function holds a DuckDB
reference query that is independent of the Spark plan. The tests compare the two results.
"""
