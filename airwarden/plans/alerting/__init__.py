"""Queries that raise alerts."""
