"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The ``*_SQL`` constant next to a query is a simple reference implementation in DuckDB SQL.
The tests compare the results of the two.
"""
