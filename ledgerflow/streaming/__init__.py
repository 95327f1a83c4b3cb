"""Structured Streaming jobs: triggered, restartable, exactly-once refreshes of the tables."""
