"""Structured Streaming jobs over documents and pages as they are stored."""
