"""Streaming jobs: ingestion and the live tables maintained from the feeds."""
