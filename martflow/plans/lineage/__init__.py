"""Lineage derived from hook calls: the dependency graph and model changes over time."""
