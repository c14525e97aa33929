"""Structured Streaming queries and the jobs that run them."""
