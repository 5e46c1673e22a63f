"""Structured Streaming jobs. Results are independent of batch boundaries, input order, duplicates and restarts."""
