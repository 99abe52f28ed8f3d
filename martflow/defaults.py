"""Default job dates, pinned to business year 2025 so that reruns are reproducible.

Every job that uses one of these dates exposes it as a parameter.
"""

from datetime import datetime

YEAR_END = datetime(2026, 1, 1)
FRESHNESS_CHECK_TIME = datetime(2026, 1, 1, 4)
ABANDONMENT_CHECK_TIME = datetime(2025, 8, 31)
QUARTERLY_CUTOFFS = (datetime(2025, 4, 1), datetime(2025, 7, 1), datetime(2025, 10, 1))
TRAINING_END = datetime(2025, 11, 15)

# Maps each run id to its exclusive load-time cutoff; ``None`` includes all rows.
HALF_YEAR_RUNS = {"midyear": datetime(2025, 7, 1), "yearend": None}
