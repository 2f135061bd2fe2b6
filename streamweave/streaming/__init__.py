"""Structured Streaming jobs: the consumer, its delivery to both stores, and stream analytics."""
