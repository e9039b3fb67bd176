"""Batch jobs and reports.

Each module defines its jobs as functions of DataFrames and tables, followed by its queries:
functions that take ``(spark, data_dir)`` and run a job on the tables in that directory.
"""
