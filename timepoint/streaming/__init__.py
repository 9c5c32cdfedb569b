"""Structured Streaming jobs that incrementally update stored tables.

Events can arrive days late and must not be dropped, so the jobs use no watermarks. State that would grow unbounded is
kept in stored tables. Additive aggregates are appended and periodically compacted. Keyed state is partitioned by day
and by a hash bucket of its key, and a micro-batch reads and rewrites only the affected partitions.
"""
