"""Predefined queries and jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

The directory is either a store or contains tables named ``<table>.parquet``. It is treated as read-only: plans write
to their ``store_location``, or to a scratch directory if none is given. Keyword arguments override the defaults.
"""
