"""Structured Streaming jobs.

Each job takes a streaming DataFrame and an ``output`` folder for its tables and checkpoint,
and returns the started query. A job can be stopped at any point and restarted with the same
folder. Late data is dropped only if the caller opts in.
"""
