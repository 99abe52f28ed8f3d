"""The shop's models: staging views, marts, the tier history and their incremental builds."""
