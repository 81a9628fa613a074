"""Batch jobs that load, update and export the lake's tables."""
