"""Structured Streaming jobs that keep models current as rows arrive."""
