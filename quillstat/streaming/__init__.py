"""Structured Streaming jobs and incremental merges over arriving files."""
