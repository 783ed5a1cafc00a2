"""Podcast listening analytics on Spark: ingestion, warehouse, reports, streams and models."""

__version__ = "0.1.0"
