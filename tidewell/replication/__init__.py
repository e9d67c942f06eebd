"""Incremental replication of document collections into typed, keyed tables and their views."""
