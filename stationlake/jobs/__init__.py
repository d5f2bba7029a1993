"""Batch jobs that write to the lake: landing, bronze loads, the silver view, mart refreshes and data tests."""
