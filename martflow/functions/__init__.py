"""Column expressions for timestamps, money and JSON payloads, using only Spark built-ins."""
