"""Predefined jobs that run on a directory of news tables. Each takes ``(spark, data_dir)``.

Jobs that write output also accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Where a job can be expressed in plain SQL, the sibling ``<name>_sql``
module provides a DuckDB reference query that the tests run as an independent check.
"""
