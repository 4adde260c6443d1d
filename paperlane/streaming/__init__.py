"""Structured Streaming jobs: incremental processing and live summaries."""
