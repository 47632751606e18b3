"""Built-in queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Each module has a companion
``*_sql`` module with the equivalent DuckDB SQL; the tests compare their results.
"""
