"""Batch jobs. Each takes a Spark session and an input directory, and returns its main result.

Jobs that write outputs also take `output_dir` and create named subdirectories in it. The default is a new
directory under `spark.checkpoint.dir`. The `sql` directory contains plain SQL equivalents of most results.
"""
