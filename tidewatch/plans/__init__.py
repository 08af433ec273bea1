"""The jobs: each builds one published table from the landed tables.

Every job comes in two forms: a function of DataFrames (for composition and
tests) and a ``*_job(spark, source_dir, ...)`` function that reads the landed
tables under ``source_dir`` and returns the result DataFrame.
"""
