"""Sinks for reports, standalone files, incrementally loaded tables and scratch data."""
