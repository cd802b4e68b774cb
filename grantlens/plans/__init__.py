"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that also write tables or reports accept an `output_dir`, which defaults to a new directory
under `spark.checkpoint.dir`. The `sql` directory contains the equivalent DuckDB queries.
"""
