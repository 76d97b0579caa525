"""Batch jobs that read datasets, write tables and report their results."""
