"""Structured Streaming versions of ingestion, merges, data quality tests and audit logging.

These streams use no watermarks, so late data is never dropped. Each produces the same final table
as its batch counterpart, regardless of arrival order or micro-batch boundaries.
"""
