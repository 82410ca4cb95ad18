"""Predefined queries over a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write results also accept ``output``,
which defaults to a new directory under the session's checkpoint directory. The ``*_sql`` modules provide
independent reference implementations in plain DuckDB SQL, which the tests compare results against.
"""
