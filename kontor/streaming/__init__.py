"""Incremental jobs: streamed payment rates and batch-wise contract merges."""
