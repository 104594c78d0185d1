"""Batch jobs. Each takes a SparkSession and the raw data directory, and returns a DataFrame.

Jobs that write tables also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
