"""Predefined plans that run the library's jobs on a directory of Parquet exports.

Every plan has the signature ``(spark, data_dir) -> DataFrame``. Plans that persist data write
to a new directory under ``spark.checkpoint.dir``, never to ``data_dir``. Each module has a
companion ``*_sql`` module with DuckDB queries that define the expected results for the tests.
"""
