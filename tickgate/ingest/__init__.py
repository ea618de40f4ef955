"""Ingestion from the quote service to the topic: fetch, flatten, encode and decode bars."""
