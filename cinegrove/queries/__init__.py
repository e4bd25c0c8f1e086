"""Predefined jobs over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write output also take ``output_dir``. Pass the same folder again to reuse, update or
resume its contents. If omitted, they write to a new folder under ``spark.checkpoint.dir``.

Companion ``*_sql`` modules define equivalent DuckDB SQL queries, used as references in the tests.
"""
