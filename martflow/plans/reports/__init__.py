"""Reports on the audit log (current and legacy formats), query history and resource usage."""
