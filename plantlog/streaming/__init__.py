"""Structured Streaming jobs that accept arbitrarily late data and recover from restarts."""
