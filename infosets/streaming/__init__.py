"""Structured Streaming jobs: dump records and transaction lines as they land."""
