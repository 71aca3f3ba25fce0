"""Structured Streaming refresh of best scores, with solve-statistics and leaderboard steps."""
