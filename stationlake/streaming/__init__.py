"""Structured Streaming jobs. Each processes the available data, stops, and resumes from its checkpoint on the next run.

Spark may replay a micro-batch after a restart, so every write in this package is idempotent.
"""
