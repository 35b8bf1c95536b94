"""Batch jobs that read from a data directory and write tables to an output directory.

Each job is safe to rerun after an interruption. Without an output directory, a job does a trial run in a new
directory under `spark.checkpoint.dir`.
"""
