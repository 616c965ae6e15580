"""Structured Streaming jobs over delivery notices."""
