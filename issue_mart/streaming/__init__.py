"""Structured Streaming jobs that keep issue data current as rows arrive."""
