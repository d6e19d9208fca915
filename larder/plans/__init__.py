"""Batch jobs, from raw files to the serving tables."""
