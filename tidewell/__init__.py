"""Tidewell: replication, publishing and analytics jobs for Apache Spark."""

__version__ = "0.1.0"
