"""Readers and writers for network data directories, raw input files, CSV exports and stored tables."""
