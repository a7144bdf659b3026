"""Spark jobs that link forum posts to stock and fund data."""

__version__ = "0.1.0"
