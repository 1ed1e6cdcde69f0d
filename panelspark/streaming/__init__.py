"""Structured Streaming jobs: ingest, feature upkeep and scoring of arriving panel rows."""
