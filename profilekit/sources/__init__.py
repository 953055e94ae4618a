"""Scans, sinks and landing jobs."""
