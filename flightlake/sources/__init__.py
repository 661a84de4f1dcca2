"""Readers for the landed tables, feed snapshots, topic records and file listings."""
