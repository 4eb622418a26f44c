"""Predefined queries over a dataset: a directory of Parquet tables holding feed, lake and warehouse state.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. The dataset is never modified.
Queries that write tables put them in ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a matching ``*_sql`` module with equivalent DuckDB SQL,
which the tests use as a reference.
"""
