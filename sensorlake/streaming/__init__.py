"""The lake's jobs as Structured Streaming queries."""
