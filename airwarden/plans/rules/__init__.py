"""Queries that load, validate and tune rules."""
