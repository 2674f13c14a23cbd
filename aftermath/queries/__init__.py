"""Predefined queries over a directory that holds the standard tables as `<name>.parquet`.

Each takes `(spark, data_dir)` and returns a DataFrame. A query that wraps a job runs it with a
new output directory under `spark.checkpoint.dir` and returns the published output.
"""
