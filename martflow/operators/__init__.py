"""General-purpose DataFrame operators that prevent key skew from stalling a job."""
