"""Batch jobs: each takes input and output locations, writes its tables and returns its main result."""
