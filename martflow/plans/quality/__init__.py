"""Data tests, source freshness and quality monitoring."""
