"""Incremental loading, quality control and reporting for city service requests, on Spark."""

__version__ = "0.1.0"
