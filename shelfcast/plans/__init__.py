"""Batch jobs. Each takes a session and the input folder and returns its result.

Jobs that write tables take ``out_dir``; without it they write to a new folder under
``spark.checkpoint.dir``. Each ``*_sql`` module holds DuckDB reference queries for the matching job
module, which the tests compare with the jobs' output.
"""
