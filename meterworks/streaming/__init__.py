"""Structured Streaming jobs.

Every ``start`` function returns the running query. Without an ``interval`` the query processes
all available data and stops; with one it keeps polling. ``awaitTermination`` raises if any of the
job's sinks fails.
"""
