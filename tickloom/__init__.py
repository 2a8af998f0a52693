"""Tickloom: ingest, correct and analyse stock trades and quotes on Spark."""

__version__ = "0.1.0"
