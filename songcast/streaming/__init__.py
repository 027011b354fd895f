"""Structured Streaming jobs that keep counts, predictions and tables current."""
