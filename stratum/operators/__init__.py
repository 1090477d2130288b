"""Reusable DataFrame operators: change-log compaction, history, quality checks."""
