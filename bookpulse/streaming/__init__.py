"""Structured Streaming jobs that keep clouds, counts, manifests and results current."""
