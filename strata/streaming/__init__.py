"""Structured Streaming versions of the landing and history jobs."""
