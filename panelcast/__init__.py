"""Prepare, forecast and monitor many monthly time series at once on Apache Spark."""

__version__ = "0.1.0"
