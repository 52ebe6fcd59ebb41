"""Structured Streaming jobs that keep layers current from arriving data."""
