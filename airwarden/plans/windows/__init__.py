"""Queries on window means."""
