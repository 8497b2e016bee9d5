"""Built-in queries. Each takes a SparkSession and a data folder and returns a DataFrame.

The ``*_sql`` modules contain equivalent DuckDB SQL, used as reference implementations in tests.
"""
