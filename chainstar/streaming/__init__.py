"""Structured Streaming jobs that keep the fact and its totals current, exactly once."""
