"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

Functions named after a report return its DataFrame lazily; ``run_*`` jobs
also write their outputs (new versions, never over what they read).
"""
