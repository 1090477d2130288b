"""Readers and writers: explicit-schema table reads, partition writes, extracts."""
