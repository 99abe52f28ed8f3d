"""CSV ingestion into the raw shop tables, and the end-to-end pipeline that builds the mart."""
