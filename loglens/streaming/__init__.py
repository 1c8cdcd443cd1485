"""Structured Streaming jobs over message-bus records and landing folders."""
