"""Structured Streaming jobs.

Each ``*_job`` function connects a streaming DataFrame to sink tables in a directory. The same job
runs on a live source or a replay of a stored log; functions taking ``(spark, data_dir)`` run the
replay.
"""
