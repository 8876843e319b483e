"""Air-quality ingestion, analytics and 72-hour forecasting for many locations on Apache Spark."""

__version__ = "0.1.0"
