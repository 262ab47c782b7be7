"""Structured Streaming jobs: extract ingest and feature refresh."""
