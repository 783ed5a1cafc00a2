"""Batch jobs.

A job takes ``(spark, source)`` and returns a DataFrame. ``source`` is a directory of raw Parquet
tables or a mapping from table name to DataFrame. Jobs that publish also take ``warehouse_dir``;
if it is omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""
