"""Ingestion, attribution, reporting and monitoring of advertising event feeds on Apache Spark."""

__version__ = "0.1.0"
