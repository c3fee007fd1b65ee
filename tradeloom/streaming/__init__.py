"""Structured Streaming jobs that consume the landing zone and resume after a restart."""
