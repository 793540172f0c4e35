"""Listening-history analytics and playlist recommendation on Apache Spark."""

__version__ = "0.1.0"
