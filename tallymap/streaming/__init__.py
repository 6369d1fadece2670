"""Structured Streaming jobs for election night and the correction period after it."""
