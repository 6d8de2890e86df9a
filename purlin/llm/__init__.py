"""Operators that prepare text corpora for training language models.

Each module defines DataFrame operators, followed by a ``(spark, data_dir)`` entry point that
applies them to a standard table. Nothing else in the library depends on this package.
"""
