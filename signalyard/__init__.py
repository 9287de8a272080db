"""Telemetry analytics on Spark: ingest, store, aggregate and query traces, logs and metrics."""

__version__ = "0.1.0"
