"""Batch jobs, grouped by domain.

A job is a function of ``(spark, data_dir)`` that reads its tables from ``data_dir`` and returns a DataFrame.
Jobs that write output also take an ``output_dir``, which defaults to a new directory in the shared workspace.
"""
