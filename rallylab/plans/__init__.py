"""Runnable jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

``data_dir`` contains the log tables as ``<name>.parquet``. Jobs that write output also accept ``out_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``.
"""
