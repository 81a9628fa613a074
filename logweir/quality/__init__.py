"""Data quality checks for ingestion completeness, data loss and deduplication across layers."""
