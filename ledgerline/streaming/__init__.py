"""Structured Streaming jobs: the incremental load and live delivery metrics."""
