"""Ingest landed JSON responses, HTML pages and pending writes into the four raw tables."""
