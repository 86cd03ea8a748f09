"""Readers, writers, feed parsing and keyed tables."""
