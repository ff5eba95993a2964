"""Batch jobs that maintain tables."""
