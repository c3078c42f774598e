"""Batch jobs.

Every job takes a SparkSession and an input path and returns its result as a DataFrame. A job that also writes
files takes ``output_dir`` and writes to a subdirectory named after the job; without ``output_dir`` it uses
a new directory under ``spark.checkpoint.dir``.
"""
