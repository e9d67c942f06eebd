"""Resumable Structured Streaming jobs. Each call processes the available data and then stops."""
