"""Data sources and sinks: files, catalog tables, relational databases and connectors."""
