"""Structured Streaming jobs over the client log and the play table."""
