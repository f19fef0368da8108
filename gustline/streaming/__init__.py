"""Structured Streaming jobs over landed forecast fetches."""
