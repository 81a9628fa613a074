"""Generate mock traffic for load tests by scaling up a real log with shifted copies and injected duplicates."""
