"""Readers, writers and the layer store."""
