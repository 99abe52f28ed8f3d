"""Estimates and statistical models for customer activity, segments, build times and failures."""
