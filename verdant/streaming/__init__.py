"""Structured Streaming jobs that keep the observation and site tables current."""
