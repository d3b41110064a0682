"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that run a job write to a new output directory under `spark.checkpoint.dir`. To choose the directory, and so
resume or update existing output, call the job in `wakeline.jobs` or `wakeline.streaming` directly.
"""
