"""Structured Streaming versions of the standardize and monitoring jobs."""
