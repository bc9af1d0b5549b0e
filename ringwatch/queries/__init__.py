"""Built-in queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write results also accept a ``store_dir``, which defaults to a scratch store in shared storage.
Each module has a matching ``*_sql`` module with reference DuckDB SQL that the tests compare results against.
"""
