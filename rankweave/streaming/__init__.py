"""Structured Streaming jobs that keep the clean price, returns, scores and funding tables current."""
