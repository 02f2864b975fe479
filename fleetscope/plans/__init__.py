"""Batch jobs, grouped by domain.

A job takes ``(spark, data_dir)`` and options, and returns a DataFrame. Its logic is implemented by
composable DataFrame transformations in the same module. If a job's result with default options
can be expressed in plain SQL, the equivalent query is in the domain's ``sql`` directory.
"""
