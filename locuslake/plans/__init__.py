"""Jobs that modify stored data. Each is safe to interrupt and rerun, and returns a report."""
