"""Warehouse-style ELT on Spark: loading, modelling, data tests and a run audit log."""

__version__ = "0.1.0"
