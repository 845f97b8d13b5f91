"""Batch jobs that take DataFrames and storage locations, and persist their output."""
