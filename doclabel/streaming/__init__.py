"""Structured Streaming jobs that update tables incrementally.

Each job stores its table and checkpoint in its own folder and resumes from there on restart. By
default it processes all available data and stops; with ``every="1 minute"`` it keeps running on
that trigger interval. No job uses a watermark, because late data must never be dropped.
"""
