"""Restartable end-to-end jobs that read a snapshot, apply operators and write the results."""
