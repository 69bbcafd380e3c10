"""Batch jobs that read datasets, apply operators and write the results."""
