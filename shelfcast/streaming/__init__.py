"""Structured Streaming jobs.

Each job processes the files that have arrived since its last run on the same ``out_dir``, then
stops and returns its table. Late data is never dropped, so jobs keep their state in stored tables
rather than on executors. The tables are partitioned so that a batch reads only the data it affects.
"""
