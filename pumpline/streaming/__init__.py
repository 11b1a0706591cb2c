"""Structured Streaming jobs: readings arrive continuously and tables stay current."""
