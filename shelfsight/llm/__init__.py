"""Operators that prepare text corpora for training language models.

The rest of the library does not import this package.  Operators take and
return DataFrames; ``jobs`` holds one function ``(spark, tables_dir)`` per job.
"""
