"""Runnable jobs. Each public job takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the survey tables as ``<name>.parquet``.
Jobs that write tables put them in a fresh folder under the shared
checkpoint folder (``spark.checkpoint.dir``) and return what they wrote.
"""
