"""Readers and writers for raw files, stored tables, table exports and the shared scratch directory."""
