"""Batch jobs that write tables. Each is safe to rerun after an interruption at any point.

Without a `target`, a job writes to a new folder under `spark.checkpoint.dir`.
"""
