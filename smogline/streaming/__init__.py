"""Structured Streaming jobs: request scoring, reading labelling and file ingestion."""
