"""Structured Streaming jobs: real-time recommendations, windows, archives, upserts and logs."""
