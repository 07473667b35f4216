"""Structured Streaming jobs that incrementally update tables as sales, corrections and claims arrive."""
