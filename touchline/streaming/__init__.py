"""Structured Streaming jobs that incrementally update result tables as files arrive."""
