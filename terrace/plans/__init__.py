"""Batch jobs that take table locations, run operators and commit the results."""
