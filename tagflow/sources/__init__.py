"""Readers for decoded logs, raw topics and JSON feeds."""
