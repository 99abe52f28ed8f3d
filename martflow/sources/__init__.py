"""Data sources and sinks: source definitions, CSV ingestion and table storage."""
