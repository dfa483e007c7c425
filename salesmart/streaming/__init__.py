"""Continuous ingestion of export files as they arrive (Structured Streaming)."""
