"""Structured Streaming jobs over the arriving trip feed."""
