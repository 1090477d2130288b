"""Structured Streaming versions of the hourly jobs, for landing folders that keep growing."""
