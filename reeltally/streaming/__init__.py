"""Structured Streaming jobs that keep tables current as files, replies and reports arrive."""
