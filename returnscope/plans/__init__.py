"""Batch jobs.

A job is a function of ``(spark, data_dir)`` that returns its result as a DataFrame. A job that
writes tables, reports or models also takes ``output_dir``; if omitted, it writes to a new
directory under ``spark.checkpoint.dir``. The ``.sql`` file of the same name, if present,
contains the equivalent query in plain SQL.
"""
