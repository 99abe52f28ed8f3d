"""The run audit log: each run has one JOB row, plus one MODEL row per started model."""
