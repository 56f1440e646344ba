"""Structured Streaming jobs over the delivered catalog and the raw JSON export."""
