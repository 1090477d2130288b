"""The warehouse's jobs: each builds one result from the raw tables."""
