"""Structured Streaming jobs: scoring prediction requests as they arrive."""
