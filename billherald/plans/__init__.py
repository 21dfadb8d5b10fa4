"""Batch jobs that read source tables, files or queued work items and persist the results."""
