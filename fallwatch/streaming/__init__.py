"""Structured Streaming jobs, sinks and runners."""
