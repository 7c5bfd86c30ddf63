"""Structured Streaming jobs over the live swipe stream."""
