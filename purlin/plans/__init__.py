"""Batch jobs.

Each module defines functions that take DataFrames and explicit paths, followed by entry points
that take ``(spark, data_dir)`` and run them on the standard tables in a data directory.
"""
