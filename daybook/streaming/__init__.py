"""Structured Streaming jobs that keep results current as landed files arrive."""
