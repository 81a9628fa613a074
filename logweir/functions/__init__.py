"""Column expressions for the formats found in access logs.

All use built-in Spark expressions and return null for malformed input instead of raising.
"""
