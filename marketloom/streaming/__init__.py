"""Structured Streaming jobs that incrementally update tables as staging files arrive."""
