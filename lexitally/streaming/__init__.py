"""Structured Streaming queries: the log-line feed, files landing in a folder,
and exactly-once table sinks."""
