"""Quality-gated ingestion, storage and analysis of five-minute price bars on Spark."""

__version__ = "0.1.0"
