"""Structured Streaming jobs: incremental landing ingest, live client metrics and stream re-scoring."""
