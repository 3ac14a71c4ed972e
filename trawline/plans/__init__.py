"""Batch jobs.

Every job takes a SparkSession and a `source` (a directory of tables, or a `Source`) and returns its
result as a DataFrame. Jobs that write tables also take an `output` directory, which defaults to a
new directory under `spark.checkpoint.dir`.
"""
