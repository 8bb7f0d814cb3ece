"""Structured Streaming forms of the jobs that run continuously.

Each module exposes a ``start_*`` function returning the running
``StreamingQuery`` (for deployment, with a processing-time trigger and a
checkpoint folder) and a bounded job of the same logic that processes all
available input once and returns the resulting table.
"""
