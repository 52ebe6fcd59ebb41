"""Composed builds and ready-to-run jobs."""
