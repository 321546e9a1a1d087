"""Batch jobs.

Each job takes a SparkSession and the directory containing its input tables, and returns its main result. Jobs
that write output also take `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Each `x_sql` module is a DuckDB SQL reference implementation of module `x`, used by the tests to verify results.
"""
