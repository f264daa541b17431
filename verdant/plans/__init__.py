"""End-to-end jobs over a folder of ``<table>.parquet`` files.

Each job function takes ``(spark, folder)`` and returns a DataFrame; the
folder is an argument, never a fixed location.  Where a job's result can be
stated in SQL, a DuckDB statement over views named like the tables sits next
to it as a ``*_SQL`` constant and the tests compare the two.
"""
