"""Timetable and punctuality analytics for public transport, on Apache Spark."""

__version__ = "0.1.0"
