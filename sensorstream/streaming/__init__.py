"""Structured Streaming jobs: alert streams, status stream, the monitor."""
