"""Jobs that chain sources and operators: per-table jobs, refreshes and incremental state."""
