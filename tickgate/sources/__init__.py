"""Data sources and sinks: Parquet tables, topics, databases and the quote service."""
