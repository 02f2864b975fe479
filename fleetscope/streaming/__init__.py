"""Structured Streaming jobs for incoming samples, counters and replica states.

Each ``start_*`` function takes streaming DataFrames and an output folder, and returns the running
queries. When restarted with the same folder, a job resumes without data loss or duplicates.
"""
