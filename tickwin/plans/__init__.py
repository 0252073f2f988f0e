"""Batch jobs.

Each module defines DataFrame transformations, followed by ``(spark, data_dir)`` entry points that
run them on the tables stored in that directory.
"""
