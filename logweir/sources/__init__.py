"""Data sources and sinks: files, lake tables, the warehouse and the topic."""
