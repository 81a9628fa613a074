"""Logweir: a data lake for web access logs, built on Spark DataFrames."""

__version__ = "0.1.0"
