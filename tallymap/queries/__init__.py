"""Ready-to-run queries over a folder of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that publish data also take
``output``, which defaults to a new folder under ``spark.checkpoint.dir``. Each module has a companion
``*_sql`` module with the equivalent DuckDB SQL, and the tests compare their results.
"""
