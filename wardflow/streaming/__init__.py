"""Structured Streaming jobs.

Each job stores its checkpoint alongside its output and commits its progress atomically with its
rows, so it can restart after any interruption without losing or duplicating input.
"""
