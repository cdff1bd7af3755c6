"""Structured Streaming jobs on message topics and landing folders. Each writes its results exactly once."""
