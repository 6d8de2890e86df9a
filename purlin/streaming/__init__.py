"""Structured Streaming jobs over the feed of file deliveries."""
