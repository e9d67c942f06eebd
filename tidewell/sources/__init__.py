"""Schema definitions, data sources and sinks."""
