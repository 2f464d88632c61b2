"""Structured Streaming jobs that update tables incrementally as files arrive.

Results are independent of micro-batch boundaries, file arrival order and restarts.
"""
