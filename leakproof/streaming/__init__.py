"""Structured Streaming jobs: the live leaderboard of latest runs and per-run prediction checks."""
