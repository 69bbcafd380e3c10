"""Structured Streaming jobs that keep datasets up to date as files arrive."""
