"""Structured Streaming jobs over the log-message stream, and stream analyses."""
